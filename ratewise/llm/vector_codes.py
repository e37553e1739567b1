"""Short codes for vectors: each part of a vector is replaced by the number of its nearest
codebook entry.

The parts are held in metric trees, built once, middle out: anchors far from each other
gather the parts around them into balls, balls that lie close are joined up to one root,
and large balls are divided again by anchors of their own.  Every ball caches the sum and
the number of its parts.  A round goes down each tree with the list of entries that may be
nearest to some part of a ball.  Balls inherit the list, and it shrinks on the way; once one
entry is left, the entry owns the whole ball and takes its cached sum.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.frames import stored
from ratewise.llm.vectors import add_groups, integer_vectors, matrix, totals_over

#: Vectors that share a tree, and parts in a ball that is not divided further.
BLOCK, LEAF = 4096, 16


def _length(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(axis=-1))


def _around_anchors(points: np.ndarray) -> list[np.ndarray]:
    """The points in groups around anchors, about as many as a group has points.

    Each new anchor is the point farthest from its own, and takes the points closer to it.
    """
    anchors, owner, away = [0], np.zeros(len(points), int), _length(points - points[0])
    while len(anchors) ** 2 < len(points):
        new = away.argmax()
        if away[new] == 0:
            break
        # A point nearer to its anchor than half the way to the new one stays.
        half_way = _length(points[anchors] - points[new]) / 2
        near = np.flatnonzero(away >= half_way[owner])
        distance = _length(points[near] - points[new])
        taken = near[distance < away[near]]
        away[taken], owner[taken] = distance[distance < away[near]], len(anchors)
        anchors.append(new)
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)


def _divide(points: np.ndarray, members: np.ndarray):
    """A ball as a pair of balls, or as the members of a leaf."""
    groups = _around_anchors(points[members]) if len(members) > LEAF else []
    if len(groups) < 2:
        return members
    balls = [_divide(points, members[g]) for g in groups]
    count = np.array([len(g) for g in groups])
    center = np.array([points[members[g]].mean(axis=0) for g in groups])
    radius = np.array([_length(points[members[g]] - c).max() for g, c in zip(groups, center)])
    # Twice the radius of a ball around two others.
    size = _length(center[:, None] - center) + radius[:, None] + radius
    np.fill_diagonal(size, np.inf)
    for _ in range(len(balls) - 1):
        a, b = divmod(int(size.argmin()), len(balls))
        balls[a] = (balls[a], balls[b])
        center[a] = (center[a] * count[a] + center[b] * count[b]) / (count[a] + count[b])
        count[a], radius[a] = count[a] + count[b], size[a, b] / 2
        size[b], size[:, b], radius[b] = np.inf, np.inf, np.inf
        size[a] = size[:, a] = _length(center - center[a]) + radius + radius[a]
        size[a, a] = np.inf
    return balls[a]


class BallTree:
    """Parts in the order of a tree's leaves, and its balls, each before its children."""

    def __init__(self, order: np.ndarray, points: np.ndarray, start: np.ndarray, end: np.ndarray,
                 child: np.ndarray, radius: np.ndarray, total: np.ndarray):
        self.order, self.points, self.start, self.end = order, points.astype(np.int64), start, end
        self.child, self.radius, self.total = child, radius, total
        self.center = total / (end - start)[:, None]

    @classmethod
    def over(cls, points: np.ndarray) -> BallTree:
        todo = [(_divide(points.astype(float), np.arange(len(points))), -1, 0)]
        leaves, start, end, child, at = [], [], [], [], 0
        while todo:
            ball, parent, side = todo.pop()
            if parent >= 0:
                child[parent][side] = len(start)
            start.append(at)
            child.append([-1, -1])
            if isinstance(ball, tuple):
                end.append(-1)
                todo += [(ball[1], len(start) - 1, 1), (ball[0], len(start) - 1, 0)]
            else:
                leaves.append(ball)
                at += len(ball)
                end.append(at)
        for i in range(len(start) - 1, -1, -1):
            if end[i] < 0:
                end[i] = end[child[i][1]]
        order, start, end = np.concatenate(leaves), np.array(start), np.array(end)
        points = points[order]
        sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), points.cumsum(axis=0)])
        total = sums[end] - sums[start]
        radius = np.array([_length(points[a:b] - t / (b - a)).max() for a, b, t in zip(start, end, total)])
        return cls(order, points, start, end, np.array(child), radius, total)

    def owners(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Balls owned whole and their entries; the other parts, by place, and theirs."""
        apart = _length((entries[:, None] - entries).astype(float))
        # Of equal entries only the first can own anything.
        distinct = ~np.tril(apart == 0, -1).any(axis=1)
        ball, listed = np.zeros(1, int), distinct[None]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        single: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, int), np.zeros(0, int))]
        norm = (entries.astype(float) ** 2).sum(axis=1)
        while len(ball):
            center = self.center[ball]
            own = (center ** 2).sum(axis=1)[:, None]
            gap = np.where(listed, own + norm - 2 * center @ entries.T.astype(float), np.inf)
            best = gap.argmin(axis=1)
            least = gap.min(axis=1)[:, None]
            # An entry counts while the plane halfway to the best one cuts the ball; the last
            # term covers rounding.
            listed = gap - least <= 2 * self.radius[ball][:, None] * apart[best] + 1e-9 * (own + norm) + 1e-6
            owned = listed.sum(axis=1) == 1
            done.append((ball[owned], best[owned]))
            leaf = ~owned & (self.child[ball, 0] < 0)
            single += self._compare(ball[leaf], listed[leaf], entries)
            below = ~owned & ~leaf
            ball, listed = self.child[ball[below]].ravel(), listed[below].repeat(2, axis=0)
        return *map(np.concatenate, zip(*done)), *map(np.concatenate, zip(*single))

    def _compare(self, leaves: np.ndarray, listed: np.ndarray,
                 entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of the leaves' parts and their nearest entries, by exact distance."""
        size = self.end[leaves] - self.start[leaves]
        leaf = np.repeat(np.arange(len(leaves)), size)
        place = np.arange(size.sum()) + np.repeat(self.end[leaves] - size.cumsum(), size)
        for i in range(0, len(place), 500):
            part, entry = np.nonzero(listed[leaf[i:i + 500]])
            here = place[i:i + 500]
            distance = ((self.points[here[part]] - entries[entry]) ** 2).sum(axis=1)
            start = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            least = np.flatnonzero(distance == np.minimum.reduceat(distance, start)[part])
            yield here, entry[least[np.unique(part[least], return_index=True)[1]]]

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each part, in the order given at first: its entry and the squared distance."""
        ball, entry, place, own = self.owners(entries)
        number = np.empty(len(self.points), int)
        number[place] = own
        for a, b, e in zip(self.start[ball], self.end[ball], entry):
            number[a:b] = e
        distance = ((self.points - entries[number]) ** 2).sum(axis=1)
        back = np.argsort(self.order)
        return number[back], distance[back]

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, order=self.order.astype(np.int32), points=self.points.astype(np.int32),
                 start=self.start, end=self.end, child=self.child, radius=self.radius, total=self.total)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, raw: bytes) -> BallTree:
        with np.load(io.BytesIO(raw)) as arrays:
            return cls(**arrays)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a task in batches of at least ``BLOCK`` rows, but for the last."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= BLOCK:
            yield pa.concat_batches(waiting)
            waiting = []
    if sum(map(len, waiting)):
        yield pa.concat_batches(waiting)


def compress_vectors(vectors: DataFrame, dims: int, parts: int = 4, entries: int = 256, rounds: int = 4,
                     id_col: str = "vec_id", vector_col: str = "embedding",
                     keep: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """Each vector's ``code`` and ``error``, and the codebooks by part, entry and component.

    Components are scaled to integers (see :func:`integer_vectors`, which also says what is
    left out).  ``code`` has two hex digits for each part (``entries`` is at most 256), ``error``
    is the squared distance between the vector and what its code stands for.  The codebooks
    start as the vectors with the smallest ids; each round moves every entry to the floor of
    its parts' mean, and one without parts stays.  With fewer vectors than ``entries``, each starts
    an entry; without any, the result is empty.  Rows that repeat an id count one by one.  The
    result has the id, the columns ``keep``, ``code`` and ``error``.
    """
    columns = (id_col, *keep)
    kept = integer_vectors(vectors, vector_col, dims, columns)
    width = dims // parts
    types = [kept.schema[c].dataType.simpleString() for c in columns]
    names = [f"c{i}" for i in range(len(columns))]

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            cut = matrix(rows.column("vector"), dims).reshape(-1, parts, width)
            trees = [BallTree.over(cut[:, p]).to_bytes() for p in range(parts)]
            whole = pa.array([0, len(rows)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(whole, column) for column in rows.columns[:-1]]
                + [pa.array([trees], pa.list_(pa.binary()))], [*names, "trees"])

    schema = ", ".join(f"{n} array<{t}>" for n, t in zip(names, types)) + ", trees array<binary>"
    trees = stored(kept.mapInArrow(build, schema), "part-trees")

    first = kept.orderBy(F.col(id_col).asc_nulls_last(), "vector").limit(entries).collect()
    books = np.array([r["vector"] for r in first], np.int64).reshape(-1, parts, width).swapaxes(0, 1).copy()
    for _ in range(rounds if len(first) else 0):
        def add(totals: np.ndarray, batch: pa.RecordBatch, books=books) -> None:
            for block in batch.column("trees"):
                for p, raw in enumerate(block):
                    tree = BallTree.from_bytes(raw.as_py())
                    ball, entry, place, own = tree.owners(books[p])
                    count = tree.end[ball] - tree.start[ball]
                    add_groups(totals[p], entry, np.column_stack([tree.total[ball], count]))
                    add_groups(totals[p], own, np.column_stack(
                        [tree.points[place], np.ones(len(place), np.int64)]))

        totals = totals_over(trees, (parts, books.shape[1], width + 1), add)
        used = totals[..., -1] > 0
        books = books.copy()
        books[used] = totals[used][:, :-1] // totals[used][:, -1:]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.column("trees")):
                found = [BallTree.from_bytes(raw.as_py()).nearest(books[p]) for p, raw in enumerate(block)]
                digits = np.column_stack([number for number, _ in found]).astype(np.uint8).tobytes().hex()
                codes = [digits[k:k + 2 * parts] for k in range(0, len(digits), 2 * parts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(n)[i].values for n in names]
                    + [pa.array(codes, pa.string()), pa.array(sum(d for _, d in found), pa.int64())],
                    [*names, "code", "error"])

    schema = ", ".join(f"{n} {t}" for n, t in zip(names, types)) + ", code string, error long"
    return stored(trees.mapInArrow(encode, schema), "codes").toDF(*columns, "code", "error"), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding: its code and error, the error of its label, and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    found, books = compress_vectors(vectors, dims=64, keep=("label",))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    # Stored, so that the join can split a label that very many vectors bear.
    labels = stored(found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")),
                    "label-errors")
    return found.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
