"""Read and write a file of token ids in the Zstandard seekable format.

    frame of document 0 | frame of document 1 | ... | directory | seek table

Each document is an independent frame of little-endian token ids. The directory is a skippable frame
containing the token id width, the document ids and a checksum of all frame metadata. The seek table
stores each frame's compressed size, uncompressed size and checksum. Any Zstandard decoder can
decompress the file to the raw token ids.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from tallygrid.llm.batches import lengths_to_offsets
from tallygrid.llm.tokenizing import TOKEN_DTYPE

# Magic numbers and layouts of the seekable format. The directory is specific to this library.
_DIRECTORY_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DIRECTORY_HEADER = struct.Struct("<BI")
_DIRECTORY_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


class SeekableWriter:
    """Appends documents to a stream. Call :meth:`finish` to finalize the file."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3):
        self._stream = stream
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Write one document as an independent frame."""
        uncompressed = ids.astype(self._id_type).tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(ids)

    def finish(self) -> None:
        """Write the directory and the seek table."""
        doc_entries = np.array(
            [(i or 0, i is None) for i in self.doc_ids], _DIRECTORY_ENTRY
        ).tobytes()
        id_bytes = self._id_type.itemsize
        seek_entries = np.array(self._entries, _SEEK_ENTRY).tobytes()
        header = _DIRECTORY_HEADER.pack(
            id_bytes, _checksum(doc_entries + seek_entries, seed=id_bytes)
        )
        self._write_frame(
            _build_skippable_frame(_DIRECTORY_MAGIC, header + doc_entries), b""
        )
        seek_table = np.array(self._entries, _SEEK_ENTRY).tobytes()
        footer = _FOOTER.pack(len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table + footer)
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class SeekableReader:
    """Reads the directory and seek table eagerly, and document frames on demand."""

    def __init__(self, stream: BinaryIO, size: int):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        n_frames, flags, magic = _FOOTER.unpack(self._read(size - _FOOTER.size, size))
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC) or not n_frames:
            raise CorruptFileError("the file does not end in a seek table")
        table_start = size - _FOOTER.size - n_frames * _SEEK_ENTRY.itemsize
        self._entries = np.frombuffer(
            self._read(table_start, size - _FOOTER.size), _SEEK_ENTRY
        )
        self._positions = lengths_to_offsets(self._entries["stored"])
        if self._positions[-1] + _SKIPPABLE_HEADER.size != table_start:
            raise CorruptFileError(
                "the seek table does not add up to the size of the file"
            )

        directory = self._read(*self._positions[-2:])[_SKIPPABLE_HEADER.size :]
        id_bytes, checksum = _DIRECTORY_HEADER.unpack_from(directory)
        doc_entries = directory[_DIRECTORY_HEADER.size :]
        if (
            _checksum(doc_entries + self._entries[:-1].tobytes(), seed=id_bytes)
            != checksum
        ):
            raise CorruptFileError(
                "the directory or the seek table does not match its checksum"
            )
        self._id_type = np.dtype(f"<u{id_bytes}")
        parsed_entries = np.frombuffer(doc_entries, _DIRECTORY_ENTRY).tolist()
        self.doc_ids = [
            None if is_null else doc_id for doc_id, is_null in parsed_entries
        ]
        self.token_offsets = lengths_to_offsets(self._entries["plain"][:-1] // id_bytes)

    def ids(self, frame: int) -> np.ndarray:
        """Return the token ids of the document at index ``frame``, verifying its checksum."""
        try:
            uncompressed = self._decompressor.decompress(
                self._read(*self._positions[frame : frame + 2])
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {frame} cannot be decompressed") from error
        if _checksum(uncompressed) != self._entries["checksum"][frame]:
            raise CorruptFileError(f"frame {frame} does not match its checksum")
        return np.frombuffer(uncompressed, self._id_type).astype(TOKEN_DTYPE)

    def _read(self, start: int, stop: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is too short")
        self._stream.seek(int(start))
        return self._stream.read(int(stop - start))


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _checksum(payload: bytes, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(payload, seed) & 0xFFFFFFFF
