"""Version-2 vector tile encoding and decoding for polygon layers.

A tile is a protobuf message: Tile{layers=3}, Layer{name=1, features=2, keys=3,
values=4, extent=5, version=15}, Feature{id=1, tags=2 (packed), type=3,
geometry=4 (packed)}, Value{string=1, float=2, double=3, int=4, uint=5, sint=6,
bool=7}.  Geometry is a command stream: a command word is ``count << 3 | id``
with MoveTo = 1, LineTo = 2, ClosePath = 7, followed by zig-zag encoded deltas.
Exterior rings have positive area and holes negative area in tile
coordinates; repeated points and the closing point are not written.

These helpers run inside Spark tasks: outlines are encoded a batch at a time, and a tile is
written and read feature by feature, so that a large one needs little more memory than its bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np

MOVE_TO, LINE_TO, CLOSE_PATH = 1, 2, 7
POLYGON = 3
EXTENT = 4096
VERSION = 2

Ring = list[tuple[int, int]]


# ---------------------------------------------------------------- protobuf primitives


def _varint(n: int) -> bytes:
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _key(field: int, wire: int) -> bytes:
    return _varint((field << 3) | wire)


def _len_field(field: int, payload: bytes) -> bytes:
    return _key(field, 2) + _varint(len(payload)) + payload


def _zigzag(n: int) -> int:
    return (n << 1) ^ (n >> 63)


def _unzigzag(n: int) -> int:
    return (n >> 1) ^ -(n & 1)


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7


def _fields(buf: bytes) -> Iterable[tuple[int, int, object]]:
    pos = 0
    while pos < len(buf):
        key, pos = _read_varint(buf, pos)
        field, wire = key >> 3, key & 7
        if wire == 0:
            val, pos = _read_varint(buf, pos)
        elif wire == 2:
            n, pos = _read_varint(buf, pos)
            val, pos = buf[pos:pos + n], pos + n
        elif wire == 1:
            val, pos = buf[pos:pos + 8], pos + 8
        elif wire == 5:
            val, pos = buf[pos:pos + 4], pos + 4
        else:
            raise ValueError(f"unsupported wire type {wire}")
        yield field, wire, val


def _packed(vals: Iterable[int]) -> bytes:
    return b"".join(_varint(v) for v in vals)


def _unpacked(buf: bytes) -> list[int]:
    out, pos = [], 0
    while pos < len(buf):
        v, pos = _read_varint(buf, pos)
        out.append(v)
    return out


# ---------------------------------------------------------------- geometry


def signed_area(ring: Ring) -> float:
    """Shoelace area; positive for the exterior orientation of a tile."""
    s = 0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        s += x1 * y2 - x2 * y1
    return s / 2.0


def _clean(ring: Ring) -> Ring:
    pts = [tuple(p) for p in ring]
    if len(pts) > 1 and pts[0] == pts[-1]:
        pts = pts[:-1]
    out: Ring = []
    for p in pts:
        if not out or out[-1] != p:
            out.append(p)
    while len(out) > 1 and out[0] == out[-1]:
        out.pop()
    return out


def encode_polygon(rings: list[Ring]) -> list[int]:
    """Command stream of one polygon: the first ring is the exterior, the rest holes."""
    cmds: list[int] = []
    cx = cy = 0
    for i, raw in enumerate(rings):
        ring = _clean(raw)
        if len(ring) < 3:
            continue
        area = signed_area(ring)
        if (i == 0 and area < 0) or (i > 0 and area > 0):
            ring = ring[::-1]
        x, y = ring[0]
        cmds += [(1 << 3) | MOVE_TO, _zigzag(x - cx), _zigzag(y - cy)]
        cx, cy = x, y
        cmds.append(((len(ring) - 1) << 3) | LINE_TO)
        for x, y in ring[1:]:
            cmds += [_zigzag(x - cx), _zigzag(y - cy)]
            cx, cy = x, y
        cmds.append((1 << 3) | CLOSE_PATH)
    return cmds


def encode_polygons(first: np.ndarray, ring: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed command streams, as of ``encode_polygon``, of many polygons at once: all their bytes, and each one's number.

    ``first`` holds each polygon's first ring and, at its end, the number of rings; ``ring`` the ring of each point, in order."""
    keep = np.ones(len(x), bool)
    keep[1:] = (ring[1:] != ring[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1])
    ring, x, y = ring[keep], x[keep], y[keep]
    start = np.searchsorted(ring, np.arange(first[-1] + 1))
    head, last = start[ring], start[ring + 1] - 1
    at = np.arange(len(x))
    keep = (at != last) | (at == head) | (x != x[head]) | (y != y[head])
    size = np.bincount(ring[keep], minlength=first[-1])
    keep &= size[ring] >= 3
    ring, x, y = ring[keep], x[keep], y[keep]
    start = np.searchsorted(ring, np.arange(first[-1] + 1))
    size = np.diff(start)
    at = np.arange(len(x)) - start[ring]
    after = np.where(at + 1 == size[ring], start[ring], np.arange(len(x)) + 1)
    area = np.concatenate([[0], np.cumsum(x * y[after] - x[after] * y)])
    area = area[start[1:]] - area[start[:-1]]
    exterior = np.zeros(first[-1], bool)
    exterior[first[:-1][np.diff(first) > 0]] = True
    turned = np.where(exterior, area < 0, area > 0)[ring]
    order = start[ring] + np.where(turned, size[ring] - 1 - at, at)
    x, y = x[order], y[order]
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    begins = np.ones(len(x), bool)
    begins[1:] = owner[ring[1:]] != owner[ring[:-1]]
    words = np.where(size > 0, 2 * size + 3, 0)
    place = np.concatenate([[0], np.cumsum(words)])
    out = np.full(place[-1], (1 << 3) | CLOSE_PATH, np.int64)
    used = size > 0
    out[place[:-1][used]] = (1 << 3) | MOVE_TO
    out[place[:-1][used] + 3] = ((size[used] - 1) << 3) | LINE_TO
    to = place[ring] + np.where(at == 0, 1, 2 + 2 * at)
    for k, c in enumerate((x, y)):
        step = c - np.where(begins, 0, np.roll(c, 1))
        out[to + k] = (step << 1) ^ (step >> 63)
    shifts = 7 * np.arange(5)
    length = 1 + (out[:, None] >> shifts[1:] > 0).sum(1)
    spread = (out[:, None] >> shifts) & 0x7F | np.where(np.arange(5) < length[:, None] - 1, 0x80, 0)
    total = np.bincount(np.repeat(owner, words), weights=length, minlength=len(first) - 1).astype(np.int64)
    return spread[np.arange(5) < length[:, None]].astype(np.uint8), total


def decode_polygon(cmds: list[int]) -> list[Ring]:
    rings: list[Ring] = []
    cx = cy = 0
    i = 0
    current: Ring = []
    while i < len(cmds):
        word = cmds[i]
        i += 1
        cid, count = word & 7, word >> 3
        if cid == CLOSE_PATH:
            if current:
                rings.append(current + [current[0]])
            current = []
            continue
        for _ in range(count):
            cx += _unzigzag(cmds[i])
            cy += _unzigzag(cmds[i + 1])
            i += 2
            if cid == MOVE_TO:
                current = [(cx, cy)]
            else:
                current.append((cx, cy))
    return rings


# ---------------------------------------------------------------- values


def _encode_value(v: object) -> bytes:
    if isinstance(v, bool):
        return _key(7, 0) + _varint(int(v))
    if isinstance(v, int):
        return _key(4, 0) + _varint(v & 0xFFFFFFFFFFFFFFFF)
    if isinstance(v, float):
        return _key(3, 1) + struct.pack("<d", v)
    return _len_field(1, str(v).encode("utf-8"))


def _decode_value(buf: bytes) -> object:
    for field, _, val in _fields(buf):
        if field == 1:
            return str(val, "utf-8")
        if field == 2:
            return struct.unpack("<f", val)[0]
        if field == 3:
            return struct.unpack("<d", val)[0]
        if field == 4:
            return val - (1 << 64) if val >= 1 << 63 else val
        if field == 5:
            return val
        if field == 6:
            return _unzigzag(val)
        if field == 7:
            return bool(val)
    return None


# ---------------------------------------------------------------- tiles


class TileWriter:
    """A one-layer tile of polygon features, written one by one; NULL attributes are skipped."""

    def __init__(self, layer: str, extent: int = EXTENT):
        self.layer, self.extent = layer, extent
        self.keys: dict[str, int] = {}
        self.values: dict[tuple[type, object], int] = {}
        self.body = bytearray()

    def add(self, fid: int | None, attrs: dict, geometry: bytes) -> None:
        """Add a feature with its packed command stream; one without outline is left out."""
        tags = b""
        for k, v in attrs.items():
            if v is not None:
                tags += _varint(self.keys.setdefault(k, len(self.keys))) + _varint(self.values.setdefault((type(v), v), len(self.values)))
        if not geometry:
            return
        f = b"" if fid is None else _key(1, 0) + _varint(int(fid))
        if tags:
            f += _len_field(2, tags)
        self.body += _len_field(2, f + _key(3, 0) + _varint(POLYGON) + _len_field(4, geometry))

    def data(self) -> bytes:
        head = _key(15, 0) + _varint(VERSION) + _len_field(1, self.layer.encode("utf-8"))
        tail = b"".join(_len_field(3, k.encode("utf-8")) for k in self.keys)
        tail += b"".join(_len_field(4, _encode_value(v)) for (_, v) in self.values)
        tail += _key(5, 0) + _varint(self.extent)
        return b"".join([_key(3, 2), _varint(len(head) + len(self.body) + len(tail)), head, self.body, tail])


def encode_tile(layer: str, features: Iterable[tuple[int | None, dict, list[Ring]]], extent: int = EXTENT) -> bytes:
    """One-layer tile of polygon features (id, attributes, rings); NULL attributes are skipped."""
    tile = TileWriter(layer, extent)
    for fid, attrs, rings in features:
        tile.add(fid, attrs, _packed(encode_polygon(rings)))
    return tile.data()


def read_tile(data: bytes) -> Iterator[dict]:
    """Features of every layer, one by one: layer name, extent, id, attributes and rings."""
    for field, _, lay in _fields(memoryview(data)):
        if field != 3:
            continue
        name, extent, keys, values = "", EXTENT, [], []
        for f, _, v in _fields(lay):
            if f == 1:
                name = str(v, "utf-8")
            elif f == 3:
                keys.append(str(v, "utf-8"))
            elif f == 4:
                values.append(_decode_value(v))
            elif f == 5:
                extent = v
        for part, _, fb in _fields(lay):
            if part != 2:
                continue
            fid, tags, geom = None, [], []
            for f, _, v in _fields(fb):
                if f == 1:
                    fid = v
                elif f == 2:
                    tags = _unpacked(v)
                elif f == 4:
                    geom = _unpacked(v)
            attrs = {keys[tags[i]]: values[tags[i + 1]] for i in range(0, len(tags), 2)}
            yield {"layer": name, "extent": extent, "id": fid, "attrs": attrs, "rings": decode_polygon(geom)}


def decode_tile(data: bytes) -> list[dict]:
    """All features of ``read_tile``."""
    return list(read_tile(data))
