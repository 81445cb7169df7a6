"""Align the tokens that two tokenizers make of the same text.

Both cut the same bytes.  Where a token of one and a token of the other end at the
same byte, the text is cut into groups: the smallest pieces that both tokenizers
hold in whole tokens.  Tokens of the two sides whose bytes overlap are linked, and
the links of the whole corpus tell which tokens stand for each other.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.llm.rows import free_name
from paddock.session import stored

# How byte-level vocabularies of this family cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
# Ids of the second tokenizer stay below this, so that a pair of ids fits one number.
PAIR_BASE = 1 << 31
ROWS_AT_ONCE = 256
ALIGNED = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, times array<int>"
)


class Tokenizer:
    """An encoder of texts, with the bytes of each id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], pieces: list[bytes]):
        self.encode, self.pieces = encode, pieces
        self.sizes = np.array([len(piece) for piece in pieces])
        # Every id as text, with what follows it.
        self.names = {end: np.array([f"{i}{end}" for i in range(len(pieces))], object) for end in ",|;"}

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.pieces.__getitem__, ids)) == text


@lru_cache(maxsize=4)
def byte_level_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a JSON file of byte-level BPE.

    Special tokens are left out, so their strings are plain text.  The file must
    number its merges in the order in which they apply.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    merged = [model["vocab"]["".join(pair)] for pair in merges]
    if merged != sorted(set(merged)):
        raise ValueError(f"{path}: the ids do not follow the order of merges")
    names = {i: token for token, i in model["vocab"].items()}
    letters = [model["vocab"][letter] for letter in byte_of]
    ranks = {bytes(map(byte_of.__getitem__, names[i])): i for i in [*letters, *merged]}
    encoding = tiktoken.Encoding("byte_level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    return Tokenizer(lambda texts: [encoding.encode_ordinary(text) for text in texts], pieces)


@lru_cache(maxsize=4)
def piece_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a sentencepiece model."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = []
    for piece in map(model.id_to_piece, range(model.get_piece_size())):
        byte = BYTE_PIECE.fullmatch(piece)
        pieces.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())
    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), pieces)


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each group, how many tokens of each side lie before its end.

    Ends of one side are looked up in a dictionary from the other's ends to their places.
    """
    after_b = dict(zip(ends_b.tolist(), count(1)))
    found = np.fromiter(map(after_b.get, ends_a.tolist(), repeat(0)), np.int64, len(ends_a))
    shared = np.flatnonzero(found)
    return shared + 1, found[shared]


def links_of(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the two tokens of every link, from where the tokens end.

    No two tokens of a group end together before its own end.  So each end in it, of
    either side, closes one stretch of bytes that two overlapping tokens share.
    """
    closes_a, closes_b = np.zeros((2, ends_a[-1] + 1), np.int32)
    closes_a[ends_a] = closes_b[ends_b] = 1
    ends = np.flatnonzero(closes_a | closes_b)
    return closes_a.cumsum()[ends - 1], closes_b.cumsum()[ends - 1]


def groups_text(a: Tokenizer, b: Tokenizer, ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> str:
    """The groups in order, as ``a1,a2|b1;a3|b2,b3``."""
    names_a, names_b = a.names[","][ids_a], b.names[","][ids_b]
    names_a[cuts_a - 1] = a.names["|"][ids_a[cuts_a - 1]]
    names_b[cuts_b - 1] = b.names[";"][ids_b[cuts_b - 1]]
    # Tokens of side a follow each other, but for those of side b at the end of each group.
    steps = np.ones(len(ids_a), np.int64)
    steps[0] = 0
    steps[cuts_a[:-1]] += np.diff(cuts_b[:-1], prepend=0)
    places = steps.cumsum()
    parts = np.empty(len(ids_a) + len(ids_b), object)
    others = np.ones(len(parts), bool)
    others[places] = False
    parts[places], parts[others] = names_a, names_b
    return "".join(parts.tolist())[:-1]


def align(a: Tokenizer, b: Tokenizer, ids_a: list[int], ids_b: list[int], text: bytes) -> tuple:
    """The values of ``ALIGNED`` for one text; all empty unless the tokens spell it."""
    # Byte-level tokens always are the bytes of the text.
    if not ids_a or not b.spells(ids_b, text):
        return 0, 0, 0, 0, "", [], []
    ids_a, ids_b = np.array(ids_a), np.array(ids_b)
    ends_a, ends_b = a.sizes[ids_a].cumsum(), b.sizes[ids_b].cumsum()
    cuts_a, cuts_b = common_ends(ends_a, ends_b)
    at_a, at_b = links_of(ends_a, ends_b)
    pairs, times = np.unique(ids_a[at_a] * PAIR_BASE + ids_b[at_b], return_counts=True)
    groups = groups_text(a, b, ids_a, ids_b, cuts_a, cuts_b)
    return len(ids_a), len(ids_b), len(cuts_a), len(at_a), groups, pairs, times.astype(np.int32)


def align_tokens(df: DataFrame, byte_level_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """Encode every text with both tokenizers and align the tokens.

    Adds the number of tokens of each side, of groups and of links, the groups as
    text (``a1,a2|b1;a3|b2,b3``, ids in order), and for each linked pair of ids how
    often the text links it.  Columns of these names are replaced.

    A space is put before the text for the first tokenizer; the second does so by
    itself.  Texts that are missing or empty, or that a tokenizer doesn't give back
    byte for byte (some change white space), have no tokens.  Both files must be
    found at their paths on every machine.
    """
    added = StructType.fromDDL(ALIGNED)
    kept = [c for c in df.columns if c not in added.names]
    schema = StructType([*df.select(*kept).schema.fields, *added.fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level_tokenizer(byte_level_file), piece_tokenizer(piece_file)
        types = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                texts = [value or "" for value in batch.column(0).to_pylist()]
                spaced = [f" {value}" if value else "" for value in texts]
                rows = [
                    align(a, b, ids_a, ids_b, value.encode())
                    for ids_a, ids_b, value in zip(a.encode(spaced), b.encode(texts), spaced)
                ]
                arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], *arrays], names)

    return df.select(F.col(text).alias(free_name(df, "_text")), *kept).mapInArrow(run, schema)


def _links(aligned: DataFrame, *keep: str) -> DataFrame:
    return aligned.select(*keep, F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))


def link_counts(aligned: DataFrame) -> DataFrame:
    """For each linked pair of ids, the links of the whole corpus that hold it.

    ``best`` marks the pairs with the most links of their id of the second tokenizer,
    ties included.  Each such id has at most as many partners as the first one has ids.
    """
    counts = _links(aligned).groupBy("pair").agg(F.sum("times").alias("links"))
    partners = Window.partitionBy(F.col("pair") % PAIR_BASE)
    return counts.select("pair", "links", (F.col("links") == F.max("links").over(partners)).alias("best"))


def add_link_scores(aligned: DataFrame, most_broadcast: int = 1_000_000) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to the result of ``align_tokens``.

    ``n_best`` counts a text's links whose pair is the best of its second id, and
    ``count_sum`` adds up the corpus-wide count of the pair of every link.

    Few pairs make up nearly all links.  The most frequent ones, at most
    ``most_broadcast``, go to every task; only links of rarer pairs are shuffled to
    be looked up, so no pair is common enough to burden one task.
    """
    others = [c for c in aligned.columns if c not in ("pairs", "times", "n_best", "count_sum")]
    # Other columns travel in one struct, so that none can clash with those made here.
    rows = stored(
        aligned.select(F.monotonically_increasing_id().alias("at"), F.struct(*others).alias("row"), "pairs", "times")
    )
    counts = stored(link_counts(rows))
    # Pairs by the binary digits of their count: at most 64 numbers.
    digits = F.length(F.bin("links"))
    sizes = {r["digits"]: r["n"] for r in counts.groupBy(digits.alias("digits")).agg(F.count("*").alias("n")).collect()}
    least = 64
    while least > 0 and sum(n for size, n in sizes.items() if size >= least - 1) <= most_broadcast:
        least -= 1
    frequent = F.broadcast(counts.where(digits >= least))
    found = _links(rows, "at").join(frequent, "pair")
    if any(size < least for size in sizes):
        rare = _links(rows, "at").join(frequent, "pair", "left_anti")
        found = found.unionByName(rare.join(counts.where(digits < least), "pair"))
    scores = found.groupBy("at").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("links")).alias("count_sum"),
    )
    return rows.select("at", "row").join(scores, "at", "left").select(
        "row.*",
        F.coalesce("n_best", F.lit(0)).cast("bigint").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("bigint").alias("count_sum"),
    )
