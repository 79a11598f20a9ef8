SELECT repo_name, version_id, sha256('s4lt' || author_name || 'p3pp3r') AS author_name,
       sha256('s4lt' || author_email || 'p3pp3r') AS author_email, true AS encrypted
FROM (SELECT DISTINCT ON (repo_name, version_id) * FROM vcs_commits)
