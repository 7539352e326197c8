"""A sequence of token ids that can be counted and searched while it stays in bit-planes.

The matrix holds one plane for each bit of the ids, highest first. Below each plane the
ids are dealt anew: those with a 0 there come first, in their old order, then those with
a 1. So an id's place in the next plane is the number of equal bits before it, which is
looked up (rank), and the way back is the place of the n-th such bit (select). A plane
takes one bit for each id, and its counts one more for every eight.
"""

from __future__ import annotations

import io
import zipfile
from functools import cached_property

import numpy as np

_WORD = 64


class _Plane:
    """Bits in 64-bit words, with the number of ones before each word."""

    def __init__(self, words: np.ndarray, size: int):
        self.words, self.size = words, size

    @classmethod
    def of(cls, bits: np.ndarray) -> _Plane:
        padded = np.zeros(-(-len(bits) // _WORD) * _WORD + _WORD, bool)
        padded[: len(bits)] = bits
        return cls(np.packbits(padded, bitorder="little").view("<u8"), len(bits))

    @cached_property
    def before(self) -> np.ndarray:
        counts = np.zeros(len(self.words) + 1, np.int64)
        np.cumsum(np.bitwise_count(self.words), out=counts[1:])
        return counts

    @property
    def bits(self) -> np.ndarray:
        return np.unpackbits(self.words.view(np.uint8), count=self.size, bitorder="little").view(bool)

    @property
    def zeros(self) -> int:
        return self.size - int(self.before[-1])

    def ones_before(self, places: np.ndarray) -> np.ndarray:
        word, bit = np.divmod(places, _WORD)
        below = (np.uint64(1) << bit.astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def at(self, places: np.ndarray) -> np.ndarray:
        word, bit = np.divmod(places, _WORD)
        return (self.words[word] >> bit.astype(np.uint64) & np.uint64(1)).astype(bool)

    def place_of(self, bit: bool, number: np.ndarray) -> np.ndarray:
        """Where the bits with these numbers (from 0) among those equal to `bit` lie."""
        before = self.before if bit else np.arange(len(self.before)) * _WORD - self.before
        word = np.searchsorted(before, number, "right") - 1
        inside = np.unpackbits(self.words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") == bit
        nth = np.cumsum(inside, axis=1) == (number - before[word] + 1)[:, None]
        return word * _WORD + np.argmax(nth, axis=1)


class WaveletMatrix:
    """Token ids with access, counting and search; `to_bytes` gives one compressed file."""

    def __init__(self, planes: list[_Plane], size: int):
        self.planes, self.size = planes, size

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        ids, planes = np.asarray(ids, np.uint32), []
        for level in reversed(range(int(ids.max(initial=0)).bit_length())):
            bits = (ids >> np.uint32(level) & np.uint32(1)).astype(bool)
            planes.append(_Plane.of(bits))
            ids = np.concatenate([ids[~bits], ids[bits]])
        return cls(planes, len(ids))

    def to_bytes(self, **more: np.ndarray) -> bytes:
        """A compressed `.npz` archive of the planes, and of the arrays in `more`."""
        file = io.BytesIO()
        planes = {f"plane_{i:02d}": plane.words for i, plane in enumerate(self.planes)}
        arrays = {"size": np.array([self.size], "<i8"), **planes, **more}
        with zipfile.ZipFile(file, "w") as archive:
            for name, array in arrays.items():
                member = io.BytesIO()
                np.lib.format.write_array(member, array, allow_pickle=False)
                # The entry has a fixed date, so that equal ids give equal files.
                archive.writestr(zipfile.ZipInfo(f"{name}.npy"), member.getbuffer(), zipfile.ZIP_DEFLATED, 1)
        return file.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> tuple[WaveletMatrix, dict[str, np.ndarray]]:
        """The matrix in a file's content, and the other arrays stored with it."""
        with np.load(io.BytesIO(content), allow_pickle=False) as archive:
            arrays = {name: archive[name] for name in archive.files}
        size = int(arrays.pop("size")[0])
        planes = [_Plane(arrays.pop(name), size) for name in sorted(arrays) if name.startswith("plane_")]
        return cls(planes, size), arrays

    def ids(self) -> np.ndarray:
        """The whole sequence, with each deal taken back from the lowest plane up."""
        ids = np.zeros(self.size, np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            bits, dealt = plane.bits, ids
            ids = np.empty_like(dealt)
            ids[~bits] = dealt[: plane.zeros]
            ids[bits] = dealt[plane.zeros :] | np.uint32(1 << level)
        return ids

    def access(self, places: np.ndarray) -> np.ndarray:
        """The ids at these places."""
        places = np.asarray(places, np.int64)
        ids = np.zeros(len(places), np.uint32)
        for plane in self.planes:
            ones, bits = plane.ones_before(places), plane.at(places)
            ids = ids << np.uint32(1) | bits
            places = np.where(bits, plane.zeros + ones, places - ones)
        return ids

    def _block(self, token: int, begin: int, end: int) -> tuple[int, int]:
        """Where the occurrences of `token` from `begin` to `end` lie below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        edges = np.array([begin, end], np.int64)
        for level, plane in enumerate(self.planes):
            ones = plane.ones_before(edges)
            edges = plane.zeros + ones if token >> (len(self.planes) - 1 - level) & 1 else edges - ones
        return int(edges[0]), int(edges[1])

    def count(self, token: int, begin: int = 0, end: int | None = None) -> int:
        """How often `token` occurs from place `begin` up to `end`."""
        first, last = self._block(token, begin, self.size if end is None else end)
        return last - first

    def find(self, token: int) -> np.ndarray:
        """The places of all occurrences of `token`, in order."""
        places = np.arange(*self._block(token, 0, self.size))
        for level, plane in enumerate(reversed(self.planes)):
            bit = bool(token >> level & 1)
            places = plane.place_of(bit, places - plane.zeros if bit else places)
        return places
