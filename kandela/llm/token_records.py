"""Token ids in length-delimited binary record files with a separate offset index.

A record frames one document's ids:

    length of the payload     8 bytes, little-endian
    masked CRC-32 of those 8  4 bytes
    payload: the ids          2 bytes each (4 if the vocabulary has more than 65,536)
    masked CRC-32 of it       4 bytes

A checksum is masked by rotating it right by 15 bits and adding 0xA282EAD8, since the
checksum of data that holds its own checksum is weak. The index is a Parquet table with
one row per record: document, file, offset, number of ids and number of ids before it.
Readers can thus fetch records in any order without scanning the files.

Data files get unique names and count only when the index names them, so what a failed
or repeated task leaves behind is never read.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kandela.operators.joins import checked_broadcast

#: Distinct pieces of text whose ids a task keeps for the next texts.
KNOWN_PIECES = 600_000
LONGEST_KNOWN = 40
FRAME_BYTES = 16

# The vocabulary's split pattern starts a new token at a space before a visible
# character. Pieces cut there are encoded on their own with the same result.
_PIECES = re.compile("(?= [!-~¡-¬®-ɏ])")
# Texts of Latin letters and ASCII characters, without apostrophes (which can begin a
# token inside a word) or runs of white space, are also cut between letters and others:
# far fewer distinct pieces. A special token spelled out in a text must stay whole.
_SIMPLE = re.compile("[ -&(-~\nÀ-ÖØ-öø-ɏ]*")
_SIMPLE_PIECES = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+| ?[^ \nA-Za-zÀ-ÖØ-öø-ɏ]+|[ \n]")
_LETTERS = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_UNCUT = ("  ", " \n", "\n ", "\n\n", "<|")
# Byte-level vocabularies write visible bytes as the character of that number, and the
# others as characters from 256 on, in order.
_HIDDEN = [byte for byte in range(256) if not (33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174)]
_BYTE_CHARACTERS = {byte: chr(256 + place) for place, byte in enumerate(_HIDDEN)}


def _pieces(text: str) -> list[str]:
    if _SIMPLE.fullmatch(text) and not any(mark in text for mark in _UNCUT):
        return _SIMPLE_PIECES.findall(text)
    return _PIECES.split(text)


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer file, looking frequent pieces up."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.kind.itemsize == 2 else "I"
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian bytes of ``kind``."""
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        known = self.known
        pieces = [_pieces(text) for text in texts]
        new = set().union(*pieces).difference(known)
        words = list(filter(_LETTERS.fullmatch, new))
        known.update(zip(words, map(self._encode_word, words)))
        others = list(new.difference(words))
        for start in range(0, len(others), 5_000):
            some = others[start : start + 5_000]
            encodings = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            known.update(zip(some, (array(self.code, encoding.ids).tobytes() for encoding in encodings)))
        ids = [b"".join(map(known.__getitem__, each)) for each in pieces]
        for piece in new:
            if len(piece) > LONGEST_KNOWN:
                del known[piece]
        return ids

    def _encode_word(self, word: str) -> bytes:
        """Letters after at most one space are never split before merging, so the merges
        can be asked for directly, which saves a third of the time."""
        word = word.replace(" ", "Ġ") if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return array(self.code, [token.id for token in self.model.tokenize(word)]).tobytes()


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, which thus share known pieces."""
    return PieceEncoder(path)


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = len(payload).to_bytes(8, "little")
    return b"".join([length, masked_checksum(length).to_bytes(4, "little"), payload, masked_checksum(payload).to_bytes(4, "little")])


class DamagedRecord(ValueError):
    """A record's length or payload doesn't fit its checksum."""


def unframe(record: bytes) -> bytes:
    """The payload of one framed record, after checking both checksums."""
    length, payload = record[:8], record[12:-4]
    if masked_checksum(length) != int.from_bytes(record[8:12], "little") or int.from_bytes(length, "little") != len(payload):
        raise DamagedRecord("length and checksum differ")
    if masked_checksum(payload) != int.from_bytes(record[-4:], "little"):
        raise DamagedRecord("payload and checksum differ")
    return payload


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    system, path = fs.FileSystem.from_uri(uri)
    return system, path.rstrip("/")


def write_token_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encode every text and write the records in ascending ``doc_id`` order.

    ``docs`` has ``doc_id`` (long) and ``text``. Each text is followed by ``end_id``; a
    null or empty text is that id alone. Rows with equal ids each get a record, ordered
    by text; rows without an id come first. Special tokens spelled out in a text get
    their ids. ``folder`` (a URI or path that driver and executors share) receives
    ``data/`` and ``index/``; both must not exist.
    """
    data = f"{folder.rstrip('/')}/data"
    system, path = _open_folder(data)
    system.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        end = np.array([end_id], encoder.kind).tobytes()
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.records"
        files, at = _open_folder(data)
        offset = before = 0
        with files.open_output_stream(f"{at}/{name}", buffer_size=1 << 20) as out:
            for batch in batches:
                rows = []
                for start in range(0, len(batch), 500):
                    for ids in encoder.encode([text or "" for text in batch.column("text").slice(start, 500).to_pylist()]):
                        record = frame(ids + end)
                        n = (len(record) - FRAME_BYTES) // encoder.kind.itemsize
                        out.write(record)
                        rows.append((offset, before, n))
                        offset, before = offset + len(record), before + n
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part] * len(rows)), pa.array([name] * len(rows)), batch.column("doc_id"), *map(pa.array, zip(*rows)), pa.array([encoder.kind.itemsize] * len(rows))],
                        ["part", "file", "doc_id", "offset", "start_in_file", "n_tokens", "id_bytes"],
                    )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    index = ordered.mapInArrow(write, "part long, file string, doc_id long, offset long, start_in_file long, n_tokens long, id_bytes long")
    index.write.parquet(f"{folder.rstrip('/')}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record, with ``start``: the number of ids in all records before it."""
    index = spark.read.parquet(f"{folder.rstrip('/')}/index")
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("file_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = files.select("part", F.coalesce(F.sum("file_tokens").over(earlier), F.lit(0)).alias("file_start"))
    return index.join(checked_broadcast(starts)[0], "part").select(
        "doc_id", "file", "offset", "n_tokens", "id_bytes", (F.col("file_start") + F.col("start_in_file")).alias("start")
    )


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit numbers as
    binary) of every record, each checked against its checksums."""
    data = f"{folder.rstrip('/')}/data"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, at = _open_folder(data)
        name, source = None, None
        for batch in batches:
            for start in range(0, len(batch), 500):
                some = batch.slice(start, 500)
                ids = []
                for file, offset, n, width in zip(*(some.column(c).to_pylist() for c in ("file", "offset", "n_tokens", "id_bytes"))):
                    if file != name:
                        name, source = file, files.open_input_file(f"{at}/{file}")
                    payload = unframe(source.read_at(n * width + FRAME_BYTES, offset))
                    ids.append(np.frombuffer(payload, f"<u{width}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), some.column("start"), some.column("n_tokens"), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"]
                )

    return read_index(spark, folder).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
