"""Token alignment against a plain version that walks over single bytes.

The texts are made up for the tests."""

import os
import re
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from paddock.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
LONG = "Unhurried gulls wheeled over the harbour; naïve piñatas spun. " * 2_000
TEXTS = [
    "The quick brown fox", "the the the", "", None, " \n\t x  y ", "<|endoftext|> is plain text, </s> too", "Grüße, 世界! 🙂🙃",
    "a▁b", "internationalisation of counterrevolutionaries", "x\0y", "the the the", "don't 12345 $$$", LONG,
]


def plain_alignment(text):
    """Tokens of each side with their bytes' range, groups and links, or None."""
    if not text:
        return None
    raw = b" " + text.encode()
    tokenizer = Tokenizer.from_file(FILES[0])
    tokenizer.encode_special_tokens = True
    ids_a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    bytes_a = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in ids_a]
    model = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    ids_b = model.encode(text)
    bytes_b = []
    for piece in map(model.id_to_piece, ids_b):
        byte = re.fullmatch("<0x(..)>", piece)
        bytes_b.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())
    if b"".join(bytes_a) != raw or b"".join(bytes_b) != raw:
        return None
    # The token of each side that every byte belongs to.
    owner_a = [i for i, piece in enumerate(bytes_a) for _ in piece]
    owner_b = [i for i, piece in enumerate(bytes_b) for _ in piece]
    links = sorted(set(zip(owner_a, owner_b)))
    groups, start = [], 0
    for at in range(len(raw)):
        if at + 1 == len(raw) or (owner_a[at] != owner_a[at + 1] and owner_b[at] != owner_b[at + 1]):
            sides = [sorted(set(owner[start : at + 1])) for owner in (owner_a, owner_b)]
            groups.append("|".join(",".join(str(ids[i]) for i in side) for side, ids in zip(sides, (ids_a, ids_b))))
            start = at + 1
    return ids_a, ids_b, ";".join(groups), [(ids_a[i], ids_b[j]) for i, j in links]


@pytest.mark.parametrize("most_broadcast", [1_000_000, 20, 0])
def test_alignment_equals_a_walk_over_bytes(spark, most_broadcast):
    rows = [(i, text, "kept") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_a string")
    scored = alignment.add_link_scores(alignment.align_tokens(docs, *FILES), most_broadcast)
    found = {r["doc_id"]: r for r in scored.collect()}
    plain = {i: plain_alignment(text) for i, text in enumerate(TEXTS)}
    counts = Counter(link for one in plain.values() if one for link in one[3])
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    assert len(found) == len(TEXTS)
    for i, one in plain.items():
        row = found[i]
        got = (row["n_a"], row["n_b"], row["n_groups"], row["n_links"], row["groups"], row["n_best"], row["count_sum"])
        if one is None:
            assert got == (0, 0, 0, 0, "", 0, 0)
            continue
        ids_a, ids_b, groups, links = one
        best = sum(counts[link] == highest[link[1]] for link in links)
        assert got == (
            len(ids_a), len(ids_b), groups.count(";") + 1, len(links), groups, best, sum(counts[link] for link in links)
        )


def test_alignment_of_repeated_rows_and_of_nothing(spark):
    schema = "doc_id bigint, text string, at int, pair string"
    docs = spark.createDataFrame([(1, "one two", 5, "p"), (1, "one two", 5, "p"), (None, None, None, None)], schema)
    scored = alignment.add_link_scores(alignment.align_tokens(docs, *FILES))
    rows = scored.orderBy("doc_id").collect()
    assert [r["n_a"] for r in rows] == [0, 2, 2]
    assert [r["count_sum"] for r in rows] == [0, 4, 4]
    assert [(r["at"], r["pair"]) for r in rows] == [(None, None), (5, "p"), (5, "p")]
    assert alignment.add_link_scores(alignment.align_tokens(docs.limit(0), *FILES)).isEmpty()
