"""Token ids of whole texts, and token files with fixed-width packed ids.

A token file holds documents in order, every id in as few bits as the
vocabulary needs:

- magic ``TOKBITS1``, then four little-endian unsigned 64-bit integers: bits per
  id, ids per block, documents, ids
- the blocks; each begins on a whole byte, and its first id in the lowest bits
- the index: byte offset of every block, then document numbers (signed), then
  the position of every document's first id and the end of the last
- the byte offset of the index

Any id range is read by fetching the blocks that hold it and unpacking them
with numpy.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from itertools import compress, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from registry_lake.llm.words import by_batch, kept, spans
from registry_lake.session import Scratch, workspace

MAGIC = b"TOKBITS1"
BLOCK = 4096
END_OF_DOCUMENT = 2
#: Ids in one file, after which a task begins another.
FILE_IDS = 1 << 27
#: Distinct parts after which a task forgets those that the last portion of text did
#: not have; bytes of a portion; parts merged together; characters of a piece.
REMEMBERED = 300_000
PORTION = 1 << 22
LINES = 2000
PIECE = 1 << 18
#: A place between letters or digits at which a part begins in any text.
BETWEEN = re.compile(r"(?<=[^\W_])(?= [^\W_]|[、。，！？])").search
#: Texts of Latin letters, plain digits and common marks, and how byte-level BPE
#: cuts them before it merges within the parts.
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
LATIN_TEXT = re.compile(f"[\t\n\r -~\u00a1\u00a7\u00ab\u00b0\u00b7\u00bb\u00bf\u2010-\u2027{LATIN}]*").fullmatch
LETTERS_ONLY = f"^ ?[{LATIN}]*$"
PART = f"('(?:[stmd]|re|ve|ll)| ?[{LATIN}]+| ?[0-9]+| ?[^\\s0-9{LATIN}]+|\\s+)"
#: Stands between parts; Latin texts have none. A space begins a part if no white space
#: follows it. Of more white space before a part the last character is a part by itself.
MARK = "\0"
WORD_START, NO_WORD, LAST_SPACE = r" ([^\s])", r" (\s|$)", f"(\\s)(\\s){MARK}"
NULL_ID = np.iinfo(np.int64).min


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers, as the library
    gives them. Merges never cross the parts of a text, so each distinct word of
    Latin texts is cut into parts once a portion, and each distinct part is merged once
    while it is remembered; other texts, and those that name a special token, are
    encoded as they are.

    Memory stays bounded: long texts are encoded piece by piece, and of more than
    ``remembered`` parts only those of the last portion are kept."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)").search
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = CharDelimiterSplit(MARK)
        self.bytes = np.zeros(self.vocabulary, np.int64)
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.bytes[i] = len(token)  # one character stands for one byte
        self.remembered = remembered
        self.parts, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.uint32()))

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _merged(self, parts: pa.Array) -> pa.Array:
        """Ids of each part. Many are merged at once; the bytes that ids stand for tell
        which part they belong to."""
        found, stops, count = [np.empty(0, "<u4")], [np.zeros(1, np.int64)], 0
        for a in range(0, len(parts), LINES):
            some = parts[a:a + LINES].to_numpy(zero_copy_only=False)
            text = np.frombuffer(MARK.join([*some, ""]).encode(), np.uint8)
            letters = LETTERS[text].tobytes().decode("utf-16-le")
            ids = np.array(self.merger.encode_batch_fast([letters], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(text == ord(MARK)) - np.arange(len(some))
            found.append(ids)
            stops.append(count + np.searchsorted(np.cumsum(self.bytes[ids]), ends, "right"))
            count += len(ids)
        return pa.ListArray.from_arrays(pa.array(np.concatenate(stops), pa.int32()), pa.array(np.concatenate(found)))

    def _part_ids(self, parts: pa.Array) -> pa.Array:
        """Ids of each of the distinct ``parts``."""
        place = pc.index_in(parts, value_set=self.parts)
        new = parts.filter(place.is_null())
        ids = pa.concat_arrays([self.ids, self._merged(new)])
        place = pc.replace_with_mask(place, place.is_null(), pa.array(range(len(self.parts), len(ids)), pa.int32()))
        if len(ids) > self.remembered:
            self.parts, self.ids = parts, ids.take(place)
            return self.ids
        self.parts, self.ids = pa.concat_arrays([self.parts, new]), ids
        return ids.take(place)

    def _latin(self, texts: list[str]) -> list[bytes]:
        ids = by_piece(marked_words(pa.array(texts, pa.string())), lambda words: by_piece(marked_parts(words), self._part_ids))
        data, edges = ids.values.to_numpy(), ids.offsets.to_numpy()
        return [data[a:b].tobytes() for a, b in zip(edges, edges[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        cut = [list(cuts(t or "")) for t in texts]
        pieces = [p for x in cut for p in x]
        latin = [bool(LATIN_TEXT(t)) and not self.special(t) for t in pieces]
        known = iter(self._latin(list(compress(pieces, latin))))
        found = (next(known) if x else self._ids([t])[0] for t, x in zip(pieces, latin))
        return [b"".join(islice(found, len(x))) for x in cut]


def by_piece(marked: pa.Array, ids_of) -> pa.Array:
    """Ids of each text, put together from ``ids_of`` the distinct pieces between marks."""
    split = pc.split_pattern(marked, MARK)
    pieces = split.flatten().dictionary_encode()
    found = ids_of(pieces.dictionary).take(pieces.indices)
    return pa.ListArray.from_arrays(found.offsets.take(split.offsets), found.values)


def marked_words(texts: pa.Array) -> pa.Array:
    """Latin texts with a mark before every space that begins a part."""
    marked, others = pc.replace_substring(texts, " ", MARK + " "), pc.match_substring_regex(texts, NO_WORD)
    if not pc.any(others).as_py():
        return marked
    return pc.replace_with_mask(marked, others, pc.replace_substring_regex(texts.filter(others), WORD_START, MARK + r" \1"))


def marked_parts(words: pa.Array) -> pa.Array:
    """Words of Latin texts with a mark before every part."""
    others = pc.invert(pc.match_substring_regex(words, LETTERS_ONLY))
    marked = pc.replace_substring_regex(words.filter(others), PART, MARK + r"\1")
    return pc.replace_with_mask(words, others, pc.replace_substring_regex(marked, LAST_SPACE, rf"\1{MARK}\2{MARK}"))


def _letters() -> np.ndarray:
    """The letter by which byte-level BPE writes each byte: itself if it is a visible
    character of Latin-1, else the next one from U+0100 on. ``MARK`` stays as it is."""
    visible = np.isin(np.arange(256), [*range(33, 127), *range(161, 173), *range(174, 256)])
    letters = np.where(visible, np.arange(256), 255 + np.cumsum(~visible)).astype("<u2")
    letters[ord(MARK)] = ord(MARK)
    return letters


LETTERS = _letters()


def cuts(text: str):
    """The pieces of a text: a long one is cut every ``PIECE`` characters or later,
    before a space or a mark between words, which does not change its ids."""
    first = 0
    while len(text) - first > PIECE and (place := BETWEEN(text, first + PIECE)):
        yield text[first:place.start()]
        first = place.start()
    yield text[first:]


def encoder(path: str, remembered: int = REMEMBERED) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return kept((path, remembered), lambda: Encoder(path, remembered))


def encoded(batches, path: str, end: int, remembered: int = REMEMBERED):
    """For Arrow batches of ``doc_id`` and ``text``: each document's number and its
    ids with ``end`` appended, a few megabytes of text at a time."""
    last = np.array([end], "<u4").tobytes()

    def ids_of(batch):
        doc_ids, column = batch.column("doc_id"), batch.column("text")
        for a, b in spans(column, PORTION):
            for doc_id, ids in zip(doc_ids[a:b].to_pylist(), encoder(path, remembered).encode(column[a:b].to_pylist())):
                yield doc_id, ids + last

    return by_batch(ids_of, batches, keeps=(path, remembered))


def bits_for(vocabulary: int) -> int:
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each, lowest bits first. An id that needs more is an error."""
    if len(ids) and int(ids.max()) >> width:
        raise ValueError(f"id {ids.max()} does not fit {width} bits")
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids.astype("<u4")[:, None] >> np.arange(width, dtype="<u4")) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


def unpack(data: bytes, width: int, count: int) -> np.ndarray:
    if width in (8, 16, 32):
        return np.frombuffer(data, f"<u{width // 8}", count).astype("<u4")
    bits = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width, bitorder="little")
    return bits.reshape(count, width).astype("<u4") @ (np.uint32(1) << np.arange(width, dtype="<u4"))


class TokenFileWriter:
    """Writes documents one by one and keeps no more than a block of ids and
    two numbers per document in memory."""

    def __init__(self, stream, width: int):
        self.stream, self.width = stream, width
        self.doc_ids, self.starts, self.offsets = [], [0], []
        self.waiting: list[np.ndarray] = []
        self.held = 0
        self.stream.write(MAGIC + bytes(32))
        self.at = len(MAGIC) + 32

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.starts.append(self.starts[-1] + len(ids))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= 64 * BLOCK:
            self._write(self.held // BLOCK * BLOCK)

    def _write(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, "<u4")
        for a in range(0, count, BLOCK):
            data = pack(ids[a:min(a + BLOCK, count)], self.width)
            self.offsets.append(self.at)
            self.stream.write(data)
            self.at += len(data)
        self.waiting, self.held = [ids[count:]], len(ids) - count

    def close(self) -> None:
        self._write(self.held)
        index = np.array(self.offsets, "<u8").tobytes() + np.array(self.doc_ids, "<i8").tobytes() \
            + np.array(self.starts, "<u8").tobytes()
        head = np.array([self.width, BLOCK, len(self.doc_ids), self.starts[-1]], "<u8").tobytes()
        self.stream.write(index + head + np.array([self.at], "<u8").tobytes())
        self.stream.close()


class TokenFile:
    """Random access to the documents and ids of a token file."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        source.seek(size - 40)
        self.width, self.block, docs, self.count, at = map(int, np.frombuffer(source.read(40), "<u8"))
        source.seek(at)
        blocks = -(-self.count // self.block)
        self.offsets = np.append(np.frombuffer(source.read(8 * blocks), "<u8"), np.uint64(at))
        self.doc_ids = np.frombuffer(source.read(8 * docs), "<i8")
        self.starts = np.frombuffer(source.read(8 * (docs + 1)), "<u8").astype(np.int64)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids at positions ``first`` to ``last - 1`` of the file."""
        if first >= last:
            return np.empty(0, "<u4")
        a, b = first // self.block, -(-last // self.block)
        self.source.seek(int(self.offsets[a]))
        data = self.source.read(int(self.offsets[b] - self.offsets[a]))
        begin = int(self.offsets[a])
        found = [unpack(data[int(self.offsets[k]) - begin:int(self.offsets[k + 1]) - begin], self.width,
                        min(self.block, self.count - k * self.block)) for k in range(a, b)]
        return np.concatenate(found)[first - a * self.block:last - a * self.block]

    def documents(self, most: int = 1 << 20):
        """Every (document number, position of its first id, ids), reading about
        ``most`` ids at a time."""
        first = 0
        while first < len(self.doc_ids):
            last = max(first + 1, int(np.searchsorted(self.starts, self.starts[first] + most, "right")) - 1)
            ids, begin = self.ids(self.starts[first], self.starts[last]), self.starts[first]
            for k in range(first, last):
                yield self.doc_ids[k], int(self.starts[k]), ids[self.starts[k] - begin:self.starts[k + 1] - begin]
            first = last


def open_store(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, vocabulary: int | None = None,
                      end: int = END_OF_DOCUMENT) -> DataFrame:
    """Write ``doc_id`` and ``text`` of ``docs`` to token files in ``folder``,
    in ascending order of ``doc_id`` over all files, and return the files:
    ``path``, ``start`` (ids in the files before), ``n_docs``, ``n_tokens``.

    The returned table names the files of successful tasks only; what a lost
    task wrote is never read. A null text is an empty document. A null
    ``doc_id`` comes first; rows with equal ``doc_id`` are separate documents
    in the order of their texts' hashes. An empty table gives no files. Ids have the
    width of the tokenizer's vocabulary, or of a larger ``vocabulary`` if given."""
    names, types = ["path", "part", "seq", "n_docs", "n_tokens"], [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
    width = bits_for(vocabulary or encoder(tokenizer).vocabulary)

    def write(batches):
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        part, task = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        done, writer = [], None
        for doc_id, ids in encoded(batches, tokenizer, end):
            if writer is None:
                name = f"{part:08d}-{len(done):04d}-{task}.tok"
                writer = TokenFileWriter(store.open_output_stream(f"{root}/{name}"), width)
            writer.add(NULL_ID if doc_id is None else doc_id, np.frombuffer(ids, "<u4"))
            if writer.starts[-1] >= FILE_IDS:
                writer.close()
                done.append((f"{folder}/{name}", part, len(done), len(writer.doc_ids), writer.starts[-1]))
                writer = None
        if writer is not None:
            writer.close()
            done.append((f"{folder}/{name}", part, len(done), len(writer.doc_ids), writer.starts[-1]))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done) if done else [()] * 5, types)], names)

    ordered = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    files = Scratch(docs.sparkSession, "token-files").store(ordered.mapInArrow(
        write, "path string, part int, seq int, n_docs long, n_tokens long"))
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_docs", "n_tokens")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` of every document, read back from the files."""
    def read(batches):
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                store, name = open_store(path)
                with store.open_input_file(name) as source:
                    rows = []
                    for doc_id, at, ids in TokenFile(source).documents():
                        rows.append((None if doc_id == NULL_ID else doc_id, start + at, len(ids), zlib.crc32(ids.tobytes())))
                        if len(rows) == 50_000:
                            yield frame(rows)
                            rows = []
                    yield frame(rows)

    def frame(rows):
        found = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"], dtype=object)
        return found.astype("Int64")

    # a fixed number of tasks, as the few bytes of this table say nothing of the files
    return files.repartition(max(1, files.count())).mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Store every document's token ids and report them as read back."""
    files = write_token_files(spark.read.parquet(f"{root}/documents.parquet"), workspace(spark, "tokens"), tokenizer_file())
    return read_token_files(files)
