"""Token ids as length-delimited binary records with an offset index.

A record frames one document's ids:

    length of the body (8 bytes) | masked CRC-32 of those 8 bytes (4)
    body: the ids, little-endian, 2 or 4 bytes each | masked CRC-32 of the body (4)

The checksum is rotated right by 15 bits and shifted by a constant, so that a
checksum stored inside a checksummed body can't cancel itself out.  Ids take
2 bytes when the vocabulary allows.  The index, a Parquet table beside the
record files, holds every record's file and offset, so a reader can fetch
records in any order.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MASK = 0xA282EAD8
CACHED_WORDS = 1_000_000
TEXTS_AT_ONCE = 500
#: White space other than blank and line end, as a class.
OTHER_SPACE = r"[\t\x0b\f\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK) & 0xFFFFFFFF


def frame(body: bytes) -> bytes:
    head = struct.pack("<Q", len(body))
    return b"".join((head, struct.pack("<I", masked_crc(head)), body, struct.pack("<I", masked_crc(body))))


def unframe(record: bytes) -> bytes:
    """A record's body; raises ValueError when a length or checksum is wrong."""
    length, head_crc = struct.unpack_from("<QI", record)
    body = record[12:-4]
    if masked_crc(record[:8]) != head_crc or len(body) != length:
        raise ValueError("damaged record length")
    if masked_crc(body) != struct.unpack("<I", record[-4:])[0]:
        raise ValueError("damaged record body")
    return body


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Encoder(dict):
    """Encodes texts with a tokenizer file; ids come as packed bytes.

    A plain byte-level vocabulary never merges across a single blank or line
    end, so each word's ids are looked up once it has been seen.  Any other
    tokenizer, and any text with other white space or an added token, goes
    through the tokenizer as a whole.  The dictionary maps a word to its ids
    after a blank, or after a line end when it begins with one.
    """

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            setup = json.load(f)
        before = setup.get("pre_tokenizer") or {}
        self.by_word = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                        and not before.get("add_prefix_space") and not setup.get("normalizer"))
        self.irregular = "|".join([r"[\s][\s]|^\s|\s$", OTHER_SPACE, *[re.escape(t["content"]) for t in setup.get("added_tokens", [])]])
        self.kind = np.dtype("<u2" if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        self.end = self.packed([end_id])
        self.line_end = self.whole("\n")
        self.characters = byte_characters()

    def packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.kind).tobytes()

    def whole(self, text: str) -> bytes:
        return self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        letters = word.rstrip(",.")
        if word.startswith("\n"):
            ids = self.line_end + self.whole(word[1:])
        elif not letters.isalpha():
            ids = self.whole(f" {word}")
        elif letters != word:
            ids = self[letters] + self.whole(word[len(letters):])
        else:
            shown = "".join([self.characters[b] for b in f" {word}".encode()])
            ids = self.packed([t.id for t in self.tokenizer.model.tokenize(shown)])
        self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's ids and the end id; NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        plain = pc.invert(pc.match_substring_regex(texts, self.irregular)) if self.by_word else pa.array([False] * len(texts))
        quick = self.by_words(texts.filter(plain))
        for is_plain, text in zip(plain, texts):
            yield (next(quick) if is_plain.as_py() else self.whole(text.as_py())) + self.end

    def by_words(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of texts whose words are one blank or line end apart.

        Every line end, and one put before each text, begins a word.  Arrow
        finds the different words; their ids are then laid out for all.
        """
        lists = pc.split_pattern(pc.replace_substring(pc.binary_join_element_wise("", texts, "\n"), "\n", " \n"), " ")
        lists = pc.list_slice(lists, 1, return_fixed_size_list=False)
        found = lists.flatten().dictionary_encode()
        ids = [self[w] for w in found.dictionary.to_pylist()]
        size = self.kind.itemsize
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // size
        starts = np.cumsum(lengths) - lengths
        of_word = found.indices.to_numpy()
        word_lengths = lengths[of_word]
        ends = np.concatenate([[0], np.cumsum(word_lengths)])
        at = np.repeat(starts[of_word] - ends[:-1], word_lengths) + np.arange(ends[-1])
        flat = np.frombuffer(b"".join(ids), self.kind)[at]
        offsets = ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        before = len(self.line_end) // size
        for a, b in zip(offsets[:-1], offsets[1:]):
            yield flat[a + before:b].tobytes()


@lru_cache(maxsize=1)
def encoder_for(path: str, end_id: int) -> Encoder:
    """One encoder per Python worker, so that later tasks find the words of earlier ones."""
    return Encoder(path, end_id)


def write_records(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 0,
                  partitions: int | None = None) -> DataFrame:
    """Write every document's ids in ascending doc_id order and return the index.

    ``folder`` is a new folder that all executors reach, as a path or a URI
    that pyarrow's file systems know; ``tokenizer`` is a tokenizer file there
    or by default byte_bpe_50k.json in $TOKENIZER_DIR of each executor.
    Every task attempt writes a file of its own and the index lists only those
    of committed tasks, so a lost executor leaves no trace in the result.

    A NULL text counts as empty and yields the end id alone; repeated rows get
    a record each; columns other than doc_id and text are left out.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        encoder = encoder_for(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id)
        store, path = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        name = f"part-{task.partitionId():06d}-{uuid.uuid4().hex}.records"
        out, offset, before = None, 0, 0
        for batch in batches:
            if out is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}")
            rows = []
            texts = batch.column("text")
            for ids in chain.from_iterable(encoder.encode(texts.slice(i, TEXTS_AT_ONCE)) for i in range(0, len(texts), TEXTS_AT_ONCE)):
                record = frame(ids)
                out.write(record)
                n = len(ids) // encoder.kind.itemsize
                rows.append((offset, len(record), before, n))
                offset, before = offset + len(record), before + n
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 4
            k = len(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([task.partitionId()] * k, pa.int32()), pa.array([name] * k, pa.string()),
                 pa.array([encoder.kind.itemsize] * k, pa.int32()), *columns],
                names=["doc_id", "part", "file", "id_bytes", "offset", "length", "tokens_before", "n_tokens"])
        if out is not None:
            out.close()

    text = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = (text.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id").mapInArrow(
        write, f"doc_id {id_type}, part int, file string, id_bytes int, offset bigint, length bigint, "
               "tokens_before bigint, n_tokens bigint"))
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(index.schema).parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str, index: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of the indexed records, read back from the files.

    ``start`` counts the ids of all records before; ``ids_crc32`` is the
    CRC-32 of the ids as little-endian 4-byte numbers.
    """
    id_type = index.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        name, source = None, None
        for batch in batches:
            rows = []
            for r in batch.select(["file", "id_bytes", "offset", "length"]).to_pylist():
                if r["file"] != name:
                    name, source = r["file"], store.open_input_file(f"{path}/{r['file']}")
                source.seek(r["offset"])
                ids = np.frombuffer(unframe(source.read(r["length"])), f"<u{r['id_bytes']}")
                rows.append((len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), batch.column("tokens_before"), *columns],
                                             names=["doc_id", "part", "tokens_before", "n_tokens", "ids_crc32"])

    found = index.mapInArrow(read, f"doc_id {id_type}, part int, tokens_before bigint, n_tokens bigint, ids_crc32 bigint")
    # One row per record file.
    parts = (index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                                        F.lit(0)).alias("part_start")))
    return (found.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("part_start") + F.col("tokens_before")).alias("start"), "n_tokens", "ids_crc32"))
