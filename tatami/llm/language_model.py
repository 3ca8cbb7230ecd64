"""Scores of texts under a word-pair language model with deleted interpolation.

The model mixes three estimates of the next word: its share after the word
before, its share overall, and the same chance for every word. How much each
counts depends on how often the word before was seen, in buckets of powers of
two. Expectation maximisation learns those weights on held-out counts: every
block of documents is scored with its own counts taken off the totals.

Counts come from all training documents. Blocks of documents ask for the
totals of their words and word pairs and keep the answers next to their
documents, so neither a vocabulary nor a table of pairs is ever in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tatami.llm.blocks import ask, how_many, pack, told, unpack
from tatami.llm.words import scramble, word_hashes
from tatami.sources.tables import read_table

END = np.uint64(0x5851F42D4C957F2D)     # stands for the end of a document, and for what is before its first word
PAIR = np.uint64(0x9E3779B97F4A7C15)
ONCE = np.uint64(1 << 63)               # marks one of the blocks that share a key
BUCKETS, STEPS = 33, 4                  # context buckets; bins to a power of two in the held-out histogram
ROUNDS = 50


def _tokens(table: pa.Table, text_col: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and ends of all documents, the token before each, and where documents begin."""
    hashes, bounds = word_hashes(table.column(text_col), fold_case=True)
    tokens = np.insert(hashes, bounds[1:], END)
    before = np.concatenate([[END], tokens[:-1]]) if len(tokens) else tokens
    return tokens, before, bounds + np.arange(len(bounds))


def _keys(tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of words (even) and of word pairs (odd)."""
    one = np.uint64(1)
    return scramble(tokens) & ~one, scramble(before * PAIR + tokens) | one


def _log_bin(x: np.ndarray) -> np.ndarray:
    return np.where(x > 0, 1 + np.round(STEPS * np.log2(np.maximum(x, 1))), 0).astype(np.int64)


def _from_bin(b: np.ndarray) -> np.ndarray:
    return np.where(b > 0, 2.0 ** ((b - 1) / STEPS), 0)


def _bucket(context_count: np.ndarray) -> np.ndarray:
    return np.frexp(context_count.astype(np.float64))[1]


def corpus_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", train_col: str = "training") -> DataFrame:
    """Corpus counts next to the documents, one row a block, checkpointed.

    ``counts`` holds, for each document, its tokens' totals over all training
    documents. ``cells`` and ``weights`` are the block's part of the held-out
    histogram, ``new_words`` and ``train_tokens`` its part of the sums.
    """
    n_blocks, n_buckets = how_many(docs)

    def totals(table: pa.Table):
        tokens, before, bounds = _tokens(table, text_col)
        train = np.repeat(table.column(train_col).to_numpy(zero_copy_only=False).astype(bool), np.diff(bounds))
        words, pairs = _keys(tokens, before)
        keys, where = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        own = np.bincount(where, weights=np.concatenate([train, train]), minlength=len(keys)).astype(np.uint64)
        return keys, own, where[:len(tokens)], where[len(tokens):], train, bounds

    def answer(keys, values, first):
        out = np.repeat(np.add.reduceat(values, first), np.diff(np.append(first, len(keys))))
        out[first] |= ONCE
        return out

    def gather(packed: pa.Table, replies: pa.Table) -> pa.Table:
        table = unpack(packed, id_col)
        keys, own, words, pairs, train, bounds = totals(table)
        said = told(replies, keys, n_buckets, np.uint64)
        counts = said & ~ONCE
        new = int(((said >= ONCE) & (counts > 0) & (keys & np.uint64(1) == 0)).sum())
        rest = (counts - own).astype(np.int64)
        ends = bounds[1:] - 1
        context = np.concatenate([words[ends[:1]], words[:-1]]) if len(words) else words
        w, p, c = (rest[x[train]] for x in (words, pairs, context))
        cells, weights = np.unique((_bucket(c) * 4096 + _log_bin(c)) * 4096 * 4096 + _log_bin(p) * 4096 + _log_bin(w), return_counts=True)
        sink = pa.BufferOutputStream()
        columns = pa.table({"word": counts[words], "pair": counts[pairs]})
        with pa.ipc.new_stream(sink, columns.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(columns)
        listed = lambda x, kind: pa.array([x.tolist()], pa.list_(kind))
        return pa.table({"ids": pa.array([table.column(id_col).to_pylist()], pa.list_(pa.int64())),
                         "training": pa.array([table.column(train_col).to_pylist()], pa.list_(pa.bool_())),
                         "bounds": listed(bounds, pa.int64()), "counts": pa.array([sink.getvalue().to_pybytes()], pa.binary()),
                         "cells": listed(cells, pa.int64()), "weights": listed(weights, pa.int64()),
                         "new_words": pa.array([new], pa.int64()), "train_tokens": pa.array([int(train.sum())], pa.int64())})

    packs = pack(docs.select(id_col, text_col, train_col), n_blocks, id_col)
    replies = ask(packs, n_buckets, id_col, lambda table: totals(table)[:2], answer)
    return packs.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        gather, "ids array<long>, training array<boolean>, bounds array<long>, counts binary, cells array<long>, "
                "weights array<long>, new_words long, train_tokens long").checkpoint()


def mixture_weights(cells: np.ndarray, weights: np.ndarray, n_tokens: int, n_words: int) -> np.ndarray:
    """Weights of the three estimates for each context bucket, by expectation maximisation."""
    if not len(cells):
        return np.repeat([[0.0], [0.0], [1.0]], BUCKETS, axis=1)
    bucket, context = cells // 4096 ** 3, _from_bin(cells // 4096 ** 2 % 4096)
    pair, word = _from_bin(cells // 4096 % 4096), _from_bin(cells % 4096)
    chances = np.stack([np.minimum(pair / np.maximum(context, 1), 1), word / max(n_tokens, 1), np.full(len(cells), 1 / (n_words + 1))])
    mix = np.full((3, BUCKETS), 1 / 3)
    for _ in range(ROUNDS):
        parts = mix[:, bucket] * chances
        parts *= weights / parts.sum(axis=0)
        sums = np.stack([np.bincount(bucket, weights=x, minlength=BUCKETS) for x in parts]) + 0.01
        mix = sums / sums.sum(axis=0)
    return mix


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", train_col: str = "training") -> DataFrame:
    """Log10 probability of every text, with counts from the rows where ``train_col`` is true.

    A null text is empty and has one token, its end. Repeated rows count and
    are scored each. A context never seen leaves the choice to the other two
    estimates. Without training rows every word has the same chance. Columns
    other than the three named are ignored. An empty table gives no rows.
    """
    counted = corpus_counts(docs, id_col, text_col, train_col)
    sums = counted.agg(F.sum("new_words"), F.sum("train_tokens")).first()
    n_words, n_tokens = (int(x or 0) for x in sums)
    held = counted.select(F.explode(F.arrays_zip("cells", "weights")).alias("c")).groupBy("c.cells").agg(F.sum("c.weights").alias("n")).toArrow()
    mix = mixture_weights(held.column("cells").to_numpy(), held.column("n").to_numpy(), n_tokens, n_words)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, training, bounds, counts in zip(*(batch.column(c) for c in ("ids", "training", "bounds", "counts"))):
                columns = pa.ipc.open_stream(counts.as_buffer()).read_all()
                word, pair = (columns.column(c).to_numpy().astype(np.float64) for c in ("word", "pair"))
                bounds = np.array(bounds.as_py())
                context = np.concatenate([word[bounds[1] - 1:bounds[1]], word[:-1]])
                pairs_share, words_share, even_share = mix[:, _bucket(context)]
                chance = pairs_share * pair / np.maximum(context, 1) + words_share * word / max(n_tokens, 1) + even_share / (n_words + 1)
                base = (word + 1) / (n_tokens + n_words + 1)
                known = np.concatenate([[0], np.cumsum(word > 0)])[bounds]
                yield pa.record_batch({
                    id_col: pa.array(ids.as_py(), pa.int64()), train_col: pa.array(training.as_py(), pa.bool_()),
                    "n_tokens": pa.array(np.diff(bounds)), "n_known": pa.array(np.diff(known)),
                    "train_tokens": pa.array(np.full(len(bounds) - 1, n_tokens)),
                    "base_score": pa.array(np.add.reduceat(np.log10(base), bounds[:-1])),
                    "score": pa.array(np.add.reduceat(np.log10(chance), bounds[:-1]))})

    return counted.select("ids", "training", "bounds", "counts").mapInArrow(
        score, f"`{id_col}` long, `{train_col}` boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def language_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents; one in seven is held out of the training counts."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7))
    docs = read_table(spark, root, "documents").select("doc_id", "text", (fold != 2).alias("training"))
    scored = score_texts(docs)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
