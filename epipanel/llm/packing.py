"""Token sequences of fixed length, made by concatenating and cutting documents.

The first pass tokenizes every document once and saves the ids with each
task's running total. Prefix sums over the totals of the tasks give every
document its place in one long stream, which is then cut at fixed distances.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from epipanel.llm.text import released
from epipanel.session import saved

TOKENIZER_FILE = "word_bpe_49k.json"
# Bytes of text that a task tokenizes at a time; a longer text goes by itself.
SLICE_BYTES = 8_000_000
# Bytes of distinct words that a task remembers with their token ids; beyond that it starts afresh.
KEPT_BYTES = 8_000_000
# Words that the tokenizer sees as one text.
WORDS_AT_ONCE = 1000
# A character that the tokenizer keeps as a token of its own when spaces surround it.
MARK = "\x01"
# Spaces may go between these letters and punctuation, as no token holds both.
_PUNCTUATION = r"([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?])"


class WordTokens:
    """Token ids of texts, found once for each distinct word and kept for later texts.

    For tokenizers that never merge across spaces and end the last token of a
    word with ``</w>``.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.word_ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.word_ends[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True
        self.marks = np.zeros(len(self.word_ends), bool)
        self.marks[self.tokenizer.encode(MARK, add_special_tokens=False).ids] = True
        self._forget()

    def _forget(self) -> None:
        self.known: pa.Array | None = None
        self.ids, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode(self, items: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(items, add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in found]

    def _word_ids(self, words: list[str], letters: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each word.

        Words are told apart by the end of their last token if they are
        ``letters`` alone, else by a mark after each. Words that hold marks
        themselves give too many ends and are tokenized one by one.
        """
        after, ends = (" ", self.word_ends) if letters else (f" {MARK} ", self.marks)
        all_ids, all_counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for k in range(0, len(words), WORDS_AT_ONCE):
            chunk = words[k : k + WORDS_AT_ONCE]
            [ids] = self._encode([after.join([*chunk, ""])])
            stops = np.flatnonzero(ends[ids]) + 1
            if len(stops) == len(chunk):
                counts = np.diff(stops, prepend=0)
                if not letters:
                    ids, counts = np.delete(ids, stops - 1), counts - 1
            else:
                each = self._encode(chunk)
                ids, counts = np.concatenate(each), np.array([len(x) for x in each])
            all_ids.append(ids)
            all_counts.append(counts)
        return np.concatenate(all_ids), np.concatenate(all_counts)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where each of the distinct words stands among the known ones; new words are tokenized and added."""
        if self.known is None or self.known.nbytes > KEPT_BYTES:
            self._forget()
            self.known = words.slice(0, 0)
        found = pc.index_in(words, value_set=self.known)
        fresh = words.filter(pc.is_null(found))
        letters = pc.utf8_is_alpha(fresh)
        added = [fresh.filter(letters), fresh.filter(pc.invert(letters))]
        plain, plain_counts = self._word_ids(added[0].to_pylist(), True)
        other, other_counts = self._word_ids(added[1].to_pylist(), False)
        is_plain = letters.to_numpy(zero_copy_only=False)
        place = pc.fill_null(found, -1).to_numpy().astype(np.int64)
        place[place < 0] = len(self.known) + np.where(
            is_plain, np.cumsum(is_plain) - 1, len(plain_counts) + np.cumsum(~is_plain) - 1
        )
        self.known = pa.concat_arrays([self.known, *added])
        self.ids = np.concatenate([self.ids, plain, other])
        self.counts = np.concatenate([self.counts, plain_counts, other_counts])
        return place

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, each text followed by ``end_id``, and the ids of each text."""
        spaced = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        split = pc.split_pattern(pc.replace_substring_regex(spaced, _PUNCTUATION, r"\1 \2"), " ")
        items = split.flatten().dictionary_encode()
        place = self._places(items.dictionary)
        # The end id counts as one more word, after the last item of each text.
        ids, counts = np.append(self.ids, np.uint32(end_id)), np.append(self.counts, 1)
        stops = np.cumsum(pc.list_value_length(split).to_numpy())
        at = np.insert(place[items.indices.to_numpy()], stops, len(counts) - 1)
        lengths = counts[at]
        written = np.cumsum(lengths)
        places = np.repeat((np.cumsum(counts) - counts)[at] - written + lengths, lengths)
        places += np.arange(len(places))
        text_ends = written[stops + np.arange(len(stops))]
        return ids[places], np.diff(text_ends, prepend=0)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch of (id, text) after every SLICE_BYTES of text."""
    held = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64))
    cuts = np.flatnonzero(np.diff(held // SLICE_BYTES)) + 1
    for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(start, stop - start)


def _tokenized(docs: DataFrame, spec: str, end_id: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task on each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = WordTokens(spec)
        part, total = TaskContext.get().partitionId(), 0
        for texts in (some for batch in batches if batch.num_rows for some in _slices(batch)):
            ids, counts = words.encode(texts.column(1), end_id)
            bounds = np.append(0, np.cumsum(counts))
            data = ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_pydict(
                {
                    "id": texts.column(0),
                    "ids": pa.array([data[4 * a : 4 * b] for a, b in zip(bounds, bounds[1:])], pa.binary()),
                    "doc_tokens": counts,
                    "part": np.full(len(counts), part, np.int32),
                    "at": total + bounds[:-1],
                }
            )
            total += int(bounds[-1])

    return docs.mapInArrow(lambda batches: released(run(batches)), "id bigint, ids binary, doc_tokens bigint, part int, at bigint")


def pack_sequences(
    docs: DataFrame,
    *,
    length: int = 2048,
    end_id: int = 1,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut the token stream of all documents into sequences of ``length`` tokens.

    ``tokenizer_path`` names a ``tokenizers`` file whose tokens end words with
    ``</w>``; by default ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names. The file is read on the driver
    only. Each document's ids are followed by ``end_id``.

    Returns one row per piece of a document in a sequence: the id, ``start``
    (ids of the document before the piece), ``length``, ``ids`` (the piece, as
    little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id``
    and ``offset`` (its place in the sequence). Only the last sequence can be
    shorter than ``length``. Null texts count as empty and give their end id;
    repeated rows are packed each by itself; an empty table gives no rows.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    tokens = saved(_tokenized(rows, spec, end_id), "packing")
    # One row per task of the first pass, so a single running sum is small
    # and the sums can be sent to every task.
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part").withColumn("first", F.col("base") + F.col("at"))
    cut = placed.withColumn(
        "sequence_id",
        F.explode(F.expr(f"sequence(first div {length}, (first + doc_tokens - 1) div {length})")),
    )
    start = F.greatest(F.col("sequence_id") * length - F.col("first"), F.lit(0))
    stop = F.least((F.col("sequence_id") + 1) * length - F.col("first"), F.col("doc_tokens"))
    return cut.select(
        F.col("id").alias(id_col),
        start.alias("start"),
        (stop - start).alias("length"),
        F.substring("ids", (start * 4 + 1).cast("int"), ((stop - start) * 4).cast("int")).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (F.col("first") + start - F.col("sequence_id") * length).alias("offset"),
    )
