SELECT CAST(sprint_id AS VARCHAR) AS id, coalesce(project_key, '0') AS project_key, coalesce(name, '0') AS name,
  coalesce(strftime(start_date, '%Y-%m-%d %H:%M:%S'), '0') AS start_date,
  coalesce(strftime(end_date, '%Y-%m-%d %H:%M:%S'), '0') AS end_date,
  coalesce(strftime(complete_date, '%Y-%m-%d %H:%M:%S'), '0') AS complete_date,
  coalesce(CAST(board_id AS VARCHAR), '0') AS board_id
FROM sprint_board
