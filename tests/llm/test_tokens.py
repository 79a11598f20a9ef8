"""Token counts, alignments and infilling against plain versions, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from devtrail.llm.alignment import aligned_tokens, pair_counts, with_pair_counts
from devtrail.llm.infilling import fill_in_middle, restored_text
from devtrail.llm.token_counts import token_counts

PARTS = ["the", " ", "  ", "\n", "\t", "'s", "hello", " World", "é", "中文", "▁", "<s>", "</s>", "<|endoftext|>", "42", " ", "😀", "!?", "\x00", "ﬁ", "ab" * 40, "　", "<0x41>", "\r\n", "é"]


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: strings that tokenizers treat in special ways, in any order."""
    draw = random.Random(7)
    fixed = [None, "", " ", "a", "the the the", "x" * 5000, "word " * 3000, "中" * 2000, "the the the"]
    return fixed + ["".join(draw.choices(PARTS, k=draw.randint(1, 60))) for _ in range(400)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string").repartition(5)


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def test_token_counts_equal_those_of_whole_texts(docs, texts, files):
    model = sentencepiece.SentencePieceProcessor(model_file=files[1])
    want = {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(docs, files[1]).collect()} == want


def test_repeated_ids_and_empty_tables_are_counted(spark, files):
    rows = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one"), (1, None)], "doc_id long, text string")
    assert sorted(r.n_tokens for r in token_counts(rows, files[1]).collect()) == [0, 1, 2, 2]
    assert token_counts(rows.where("false"), files[1]).count() == 0


def plain_groups(text, byte_level, model):
    """Cut where both end, by sets of ends."""
    a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
    b = model.encode(text)
    letters = dict(zip((chr(c) for c in [*range(33, 127), *range(161, 173), *range(174, 256)]), [*range(33, 127), *range(161, 173), *range(174, 256)]))
    letters |= {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in letters.values())}
    a_bytes = [bytes(letters[c] for c in byte_level.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, model.id_to_piece(i)) for i in b)]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], [], []
    groups, i, j, at_a, at_b = [], 0, 0, 0, 0
    own_a, own_b = [], []
    while i < len(a) or j < len(b):
        if at_a <= at_b:
            at_a += len(a_bytes[i])
            own_a.append(a[i])
            i += 1
        else:
            at_b += len(b_bytes[j])
            own_b.append(b[j])
            j += 1
        if at_a == at_b:
            groups.append((own_a, own_b))
            own_a, own_b = [], []
    return a, b, groups


def test_alignments_equal_a_walk_over_both_tokenizations(docs, texts, files):
    byte_level, model = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    byte_level.encode_special_tokens = True
    walked = [plain_groups(t or "", byte_level, model) for t in texts]
    count = Counter((a[-1], b[-1]) for _, _, groups in walked for a, b in groups)
    most = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    want = {}
    for i, (a, b, groups) in enumerate(walked):
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        want[i] = (len(a), len(b), len(groups), text, len(links), sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links))
    found = aligned_tokens(docs, *files).cache()
    rows = with_pair_counts(found, pair_counts(found)).collect()
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in rows}
    found.unpersist()
    assert got == want
    assert sum(n > 0 for n, *_ in want.values()) > 100


def test_alignment_of_an_empty_table(docs, files):
    none = aligned_tokens(docs.where("false"), *files)
    assert with_pair_counts(none, pair_counts(none)).count() == 0


def plain_infilling(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[x:y]) for x, y in ((0, a), (a, b), (b, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_equals_a_plain_version_and_can_be_undone(spark, texts):
    shared = "One passage that many texts share, long enough for several chunks. " * 80
    made = texts + ["<P>", "a<S", "S>b <", "<M> in it", *(f"{i} {shared[i:]}{'tail' * i}" for i in range(60))]
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    found = fill_in_middle(rows)
    got = found.withColumn("restored", restored_text(found.output, found.form)).collect()
    assert {r.doc_id: (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got} == {i: plain_infilling(i, t or "") for i, t in enumerate(made)}
    assert all(r.restored == r.text for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(rows.where("false")).count() == 0
