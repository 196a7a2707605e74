"""Token-id files: a corpus as one long run of ids in document order.

The table at a path holds segments of whole documents in ascending key order. A
segment has its documents' keys and lengths, and their ids packed by Simple-8b
(``simple8b``) with the start of every block, so that a reader can unpack all
blocks at once or fetch one alone. Segments say how many ids come before them in
their part; the parts' sizes are a short list that gives each document's start.

Spark writes the table by its commit protocol: a lost executor's segments are made
again, and a failed write leaves none.

Results: every row is written, repeated rows too (equal keys in order of their
texts' hashes; a null key first). A null or empty text has the end id alone.
Texts are encoded whole. An empty table gives an empty file.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from ledgerline.llm.batches import slices
from ledgerline.llm.simple8b import pack, unpack

SEGMENT_IDS = 1_000_000
WORDS_AT_ONCE = 20_000
TEXT_BYTES_AT_ONCE = 10_000_000
MARKS = ".,;:!?"
# Letters of ASCII and Latin-1.
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())
PLAIN_WORD = f"^[{LETTERS}]+[{MARKS}]?$"


def _join(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``ids`` with these starts and sizes, one after the other."""
    total = int(sizes.sum())
    kind = np.int32 if max(total, len(ids)) < 1 << 31 else np.int64
    places = np.repeat((starts - (np.cumsum(sizes) - sizes)).astype(kind), sizes)
    places += np.arange(total, dtype=kind)
    return ids[places]


class WordEncoder:
    """Encodes texts with a tokenizer from the tokenizers library, each different word once.

    Where the tokenizer treats words between spaces apart, Arrow lists the different
    words of many texts, the library encodes that list, and the texts are put together
    from it. Plain words (Latin letters, perhaps one mark after them) skip the steps
    before the library's model if those only put letters in lower case and cut off the
    mark. Any other tokenizer gets whole texts.
    """

    def __init__(self, config: str):
        self.library = Tokenizer.from_str(config)
        added = self.library.get_added_tokens_decoder()
        plain = [token.content for token in added.values() if not (token.lstrip or token.rstrip or token.normalized)]
        self.by_word = len(plain) == len(added) > 0 and not any(map(str.isspace, "".join(plain))) and self._splits_at_spaces()
        self.between = plain[0] if self.by_word else ""
        self.model = None
        suffix = getattr(self.library.model, "end_of_word_suffix", None)
        if self.by_word and suffix and self._pieces("Word, LATIN.") == ["word", ",", "latin", "."]:
            self.model = Tokenizer(self.library.model)
            self.ends = np.zeros(self.library.get_vocab_size() + 1, bool)
            self.ends[[i for token, i in self.library.get_vocab().items() if token.endswith(suffix)]] = True

    def _pieces(self, text: str) -> list[str]:
        return [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))]

    def _splits_at_spaces(self) -> bool:
        if not (self.library.normalizer and self.library.pre_tokenizer):
            return False
        return self._pieces("one, two\nthree") == self._pieces("one,") + self._pieces("two") + self._pieces("three")

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], "<u4"), np.array([len(ids) for ids in found], np.int64)

    def _model_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and sizes of words that need the model alone."""
        ids, sizes = [], []
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at : at + WORDS_AT_ONCE]
            text = " ".join(some.to_pylist())
            self.model.pre_tokenizer = WhitespaceSplit() if text.isascii() else Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
            found = np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ids.append(found)
            sizes.append(np.diff(np.flatnonzero(self.ends[found]), prepend=-1))
        return np.concatenate(ids or [np.zeros(0, "<u4")]), np.concatenate(sizes or [np.zeros(0, np.int64)])

    def _plain_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and sizes of plain words: those of the letters, then those of the mark."""
        letters = pc.utf8_rtrim(words, characters=MARKS)
        marks = pc.utf8_ltrim(pc.utf8_slice_codeunits(words, start=-1), characters=LETTERS)
        pieces = pa.chunked_array([pc.utf8_lower(letters), marks]).combine_chunks().dictionary_encode()
        known = pieces.dictionary
        filled = pc.not_equal(known, "").to_numpy(zero_copy_only=False)
        ascii_only = pc.string_is_ascii(known).to_numpy(zero_copy_only=False)
        # Words of ASCII letters come first, as they need no step for bytes.
        order = np.concatenate([np.flatnonzero(filled & ascii_only), np.flatnonzero(~ascii_only)])
        ids, found = self._model_words(known.take(pa.array(order)))
        starts, sizes = np.zeros((2, len(known)), np.int64)
        starts[order], sizes[order] = np.cumsum(found) - found, found
        both = pieces.indices.to_numpy().reshape(2, -1).T.ravel()
        return _join(ids, starts[both], sizes[both]), sizes[both].reshape(-1, 2).sum(axis=1)

    def _other_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and sizes of words that need all of the library's steps, many in one call."""
        ids, sizes, words = [np.zeros(0, "<u4")], [np.zeros(0, np.int64)], words.to_pylist()
        border = self.library.token_to_id(self.between)
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at : at + WORDS_AT_ONCE]
            if any(self.between in word for word in some):
                found, size = self._whole(some)
            else:
                found, _ = self._whole([self.between.join(some)])
                size = np.diff(np.append(np.flatnonzero(found == border), len(found)), prepend=-1) - 1
                found = found[found != border]
            ids.append(found)
            sizes.append(size)
        return np.concatenate(ids), np.concatenate(sizes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and how many each text has. A null text has none."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            return self._whole(texts.to_pylist())
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        different = words.dictionary
        plain = np.zeros(len(different), bool)
        if self.model:
            plain = pc.match_substring_regex(different, PLAIN_WORD).to_numpy(zero_copy_only=False)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        parts = [self._plain_words(different.filter(pa.array(plain)))] if plain.any() else []
        parts.append(self._other_words(different.filter(pa.array(~plain))))
        ids, found = (np.concatenate(x) for x in zip(*parts))
        starts, sizes = np.zeros((2, len(different)), np.int64)
        starts[order], sizes[order] = np.cumsum(found) - found, found
        each = words.indices.to_numpy()
        before = np.concatenate(([0], np.cumsum(sizes[each])))
        return _join(ids, starts[each], sizes[each]), np.diff(before[np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))])


@lru_cache(maxsize=1)
def encoder_of(config: str) -> WordEncoder:
    """The worker process's encoder, made once for all of its tasks."""
    return WordEncoder(config)


def write_token_file(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Writes the ids of all ``docs``, each followed by ``end_id``, to a new table at ``path``.

    ``tokenizer_path`` names a tokenizers JSON file that the Spark driver can read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        config = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[key].dataType.simpleString()
    schema = f"part int, part_start bigint, keys array<{kind}>, sizes array<bigint>, n_ids bigint, words binary, block_starts binary, raw binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, done = encoder_of(config.value), TaskContext.get().partitionId(), 0
        keys, found, sizes, size = [], [], [], 0

        def segment() -> pa.RecordBatch:
            ids = np.concatenate(found)
            words, starts, raw = pack(ids)
            row = [part, done, keys, np.concatenate(sizes), len(ids), words.astype("<u8").tobytes(), starts.astype("<u4").tobytes(), raw.astype("<u8").tobytes()]
            kinds = [pa.int32(), pa.int64(), pa.list_(key_type), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds)], names)

        names = [field.split(" ")[0] for field in schema.split(", ")]
        for batch in batches:
            key_type = batch.column(0).type
            for some in slices(batch, TEXT_BYTES_AT_ONCE):
                ids, lengths = encoder.encode(some.column(1))
                keys += some.column(0).to_pylist()
                found.append(np.insert(ids, np.cumsum(lengths), end_id))
                sizes.append(lengths + 1)
                size += len(found[-1])
                if size >= SEGMENT_IDS:
                    yield segment()
                    done += size
                    keys, found, sizes, size = [], [], [], 0
        if keys:
            yield segment()

    order = [F.col(key), F.xxhash64(text)]
    ordered = docs.select(key, text).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(run, schema).write.parquet(path)


def read_token_file(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    table = spark.read.parquet(path)
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written part
    offsets = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    kind = table.schema["keys"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                sizes = row["sizes"].values.to_numpy()
                words, starts, raw = (np.frombuffer(row[name].as_buffer(), kind) for name, kind in (("words", "<u8"), ("block_starts", "<u4"), ("raw", "<u8")))
                ids = unpack(words, starts, raw, row["n_ids"].as_py()).astype("<u4")
                first = np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays(
                    [
                        row["keys"].values,
                        pa.array(np.full(len(sizes), row["part"].as_py(), np.int32)),
                        pa.array(first + row["part_start"].as_py()),
                        pa.array(sizes),
                        pa.array([ids[a : a + n].tobytes() for a, n in zip(first, sizes)], pa.binary()),
                    ],
                    [key, "part", "place", "n_tokens", "ids"],
                )

    docs = table.mapInArrow(run, f"{key} {kind}, part int, place bigint, n_tokens bigint, ids binary")
    return docs.join(F.broadcast(offsets), "part").select(key, (F.col("offset") + F.col("place")).alias("start"), "n_tokens", "ids")
