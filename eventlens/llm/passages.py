"""Near-duplicate passages inside texts, found by equal runs of words.

Texts are sequences of word shingles.  Passages that are similar enough have an equal run of a known
length in common, whatever else was edited.  Short runs chosen by their hashes, the anchors, mark every
such run in both texts.  Documents that share an anchor are then compared shingle by shingle.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventlens.llm.common import combined, mix, prepare, read_table, shingle_hashes, slices, stored, unused, word_list

WIDTH = 5
MIN_WORDS = 50
SIMILARITY = 0.8
_HUB_SHARE = 2000
_FEW_PAIRS = 500_000


def compact_windows(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places whose value is the smallest of a run of at least ``least``, with the run's ends.

    A value of 0 ends a text; the array starts and ends with one.  Among equal values the first
    counts as the smallest.
    """
    n = len(values)
    lows = [values]  # lows[j][i]: smallest of the 2**j values from i on
    while 2 ** len(lows) < n:
        last, step = lows[-1], 2 ** (len(lows) - 1)
        lows.append(np.minimum(last[:-step], last[step:]))
    if n < least + 2:
        return (np.empty(0, np.int64),) * 3
    j = least.bit_length() - 1
    best = np.minimum(lows[j][:n - least + 1], lows[j][least - 2 ** j:][:n - least + 1])
    # A place is a run's smallest exactly when the largest minimum of the runs around it is its own.
    pad = np.zeros(least - 1, values.dtype)
    best = np.concatenate([pad, best, pad])
    for k in range(j):
        best = np.maximum(best[:-2 ** k], best[2 ** k:])
    best = np.maximum(best[:n], best[least - 2 ** j:][:n])
    at = np.flatnonzero((values == best) & (values > 0))
    mine = values[at]
    left, right = at.copy(), at.copy()
    for j in range(len(lows) - 1, -1, -1):
        step, low = 2 ** j, lows[j]
        start = left - step
        grow = (start >= 0) & (low[np.clip(start, 0, len(low) - 1)] > mine)
        left = np.where(grow, start, left)
        start = right + 1
        grow = (start + step <= n) & (low[np.clip(start, 0, len(low) - 1)] >= mine)
        right = np.where(grow, right + step, right)
    wide = right - left + 1 >= least
    return at[wide], left[wide], right[wide]


def _runs(shingles: np.ndarray, least: int) -> list[tuple[int, np.ndarray]]:
    """Hashes of all runs of 1, 2, 4 and so on shingles, and at last of ``least``: width and hashes."""
    levels = [(1, shingles)]
    while (width := levels[-1][0]) < least:
        last, step = levels[-1][1], min(width, least - width)
        if len(last) <= step:
            break
        levels.append((width + step, mix(mix(last[:-step]) + last[step:])))
    return levels


def run_index(shingles: np.ndarray, least: int) -> list[tuple]:
    """Runs of a text for :func:`matching_passages`: hashes by place, places by hash, sorted hashes."""
    return [(runs, order := np.argsort(runs, kind="stable"), runs[order]) for _, runs in _runs(shingles, least)]


def _equal_passages(at: np.ndarray, place: np.ndarray, mine: np.ndarray, runs: np.ndarray, width: int) -> list[tuple]:
    """Join runs found at ``place`` while both texts go on alike; moves ``place`` onto the joint course."""
    found, k = [], 0
    while k < len(at):
        size, step = 1, 64
        while True:
            a, b = at[k] + size, place[k] + size
            n = min(step, len(mine) - a, len(runs) - b)
            differ = np.flatnonzero(mine[a:a + n] != runs[b:b + n]) if n > 0 else ()
            size += int(differ[0]) if len(differ) else max(n, 0)
            if len(differ) or n < step:
                break
            step *= 2
        place[k:k + size] = place[k] + np.arange(size)
        found.append((int(at[k]), int(at[k]) + size + width - 2, int(place[k])))
        k += size
    return found


def _loose(at: np.ndarray, similarity: float) -> np.ndarray:
    """Where to part shared places: between neighbours that no run with enough shared places joins."""
    turn = np.arange(len(at))
    start = np.minimum.accumulate(turn - similarity * at)
    end = np.maximum.accumulate((turn + 1 - similarity * (at + 1))[::-1])[::-1]
    return np.flatnonzero(end[1:] < start[:-1] - 1e-6) + 1


def matching_passages(first: list[tuple], second: np.ndarray, least: int, similarity: float,
                      runs_of_second: list[tuple] | None = None) -> list[tuple]:
    """Runs of ``second`` that nearly repeat a run of ``first``: start, end, and start in ``first``.

    ``first`` comes from :func:`run_index`.  Every shingle is aligned by the longest equal run around
    it, so a phrase that also stands elsewhere stays with its passage.  Shared shingles are judged as a
    whole first; where they differ too much they are parted at the widest gap, or where the distance
    between the texts changes most.  Equal runs of ``least`` are always found.  Positions count
    shingles, ends are included.
    """
    n = len(second)
    there, equal = np.full(n, -1), []
    for (runs, order, ordered), (width, mine) in zip(first, runs_of_second or _runs(second, least)):
        low = np.searchsorted(ordered, mine)
        at = np.flatnonzero(ordered[np.minimum(low, len(ordered) - 1)] == mine)
        if width == 1 and len(at) < similarity * least:
            return []
        if not len(at):
            break
        place = order[low[at]]
        if width == least:
            equal = _equal_passages(at, place, mine, runs, width)
        last = np.full(n, -1)
        last[at] = np.arange(len(at))
        last = np.maximum.accumulate(last)
        ahead = np.arange(n) - at[last]
        there = np.where((last >= 0) & (ahead < width), place[last] + ahead, there)
    hit = np.flatnonzero(there >= 0)
    there, text = there[hit], first[0][0]
    found, todo = [], [(hit, there)]
    while todo:
        at, to = todo.pop()
        if len(at) < similarity * least or at[-1] - at[0] + 1 < least:
            continue
        cuts = _loose(at, similarity)
        if len(cuts):
            todo += zip(np.split(at, cuts), np.split(to, cuts))
            continue
        course = np.argsort(to - at, kind="stable")
        turns = np.diff((to - at)[course])
        x, y = np.unique(second[at[0]:at[-1] + 1]), np.unique(text[to.min():to.max() + 1])
        common = len(np.intersect1d(x, y, assume_unique=True))
        if common >= similarity * (len(x) + len(y) - common):
            found.append((int(at[0]), int(at[-1]), int(to[0])))
        elif turns.max() >= np.diff(at).max():
            for part in np.split(course, [int(turns.argmax()) + 1]):
                part.sort()
                todo.append((at[part], to[part]))
        else:
            cut = [int(np.diff(at).argmax()) + 1]
            todo += zip(np.split(at, cut), np.split(to, cut))
    found += [e for e in equal if not any(f[0] <= e[0] and e[1] <= f[1] for f in found)]
    return sorted(found)


def common_run(least: int, similarity: float) -> int:
    """Length of an equal run that any two passages of ``least`` shingles or more with ``similarity`` share.

    Every place where they part costs both of them ``WIDTH - 1`` shingles, so longer passages may part
    more often, but have longer runs between.
    """
    runs = []
    for parts in range(1, least + 1):
        cost = 2 * (WIDTH - 1) * (parts - 1)
        shared = max(similarity * least, cost * similarity / (1 - similarity) if similarity < 1 else (parts > 1) * 1e9)
        runs.append(math.ceil(shared / parts - 1e-6))
    return max(1, min(runs))


def anchors(shingles: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of chosen short runs: equal runs of ``run`` shingles have one in common at least.

    Of all neighbouring short runs within ``run`` shingles the one with the smallest hash is chosen.
    Where a text repeats a word or a phrase over and over, only the first and last of equal runs are chosen, and
    the runs next to the stretch.  The third array marks those inside: many texts have such a stretch and nothing else in common.
    """
    width = (run + 1) // 2
    hashes = mix(_runs(shingles, width)[-1][1] * np.uint64(0x9E3779B97F4A7C15))
    near = np.lib.stride_tricks.sliding_window_view(hashes, run + 1 - width)
    at = np.unique(near.argmin(1) + np.arange(len(near)))
    again = np.zeros(len(hashes) + 2, bool)  # runs that overlap an equal one, with a place before and after
    for step in range(1, min(width, len(hashes))):
        same = np.flatnonzero(hashes[step:] == hashes[:-step]) + 1
        again[same] = again[same + step] = True
    if again.any():
        edges = np.flatnonzero(again[1:] != again[:-1])
        start, end = edges[::2], edges[1::2] - 1
        inside = at[again[at + 1]]
        stretch = np.searchsorted(start, inside, "right") - 1
        order = np.lexsort((inside, hashes[inside], stretch))
        inside, stretch = inside[order], stretch[order]
        other = (stretch[1:] != stretch[:-1]) | (hashes[inside[1:]] != hashes[inside[:-1]])
        beside = np.r_[start[stretch] - 1, end[stretch] + 1]
        at = np.unique(np.r_[at[~again[at + 1]], inside[np.r_[True, other] | np.r_[other, True]],
                             beside[(beside >= 0) & (beside < len(hashes))]]) if len(inside) else at
    return at, hashes[at], again[at + 1]


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least ``min_words`` words that nearly repeat a passage of another document.

    Returns one row per passage: the id, start_word, end_word (excluded), first_id (a document with a
    smaller id that has it too) and first_word.  The passage in the document with the smallest id is
    the original and has no row of its own.  Case of A to Z is ignored.  Shorter, empty and null
    texts have no passages.  Ids are unique whole numbers; rows
    without one are passed over.

    Every anchor leads to the first document that has it.  Where that one does not have the passage,
    all other earlier documents with the anchor are tried by the words around it, until one has the
    passage or none is left.
    """
    least = min_words - WIDTH + 1
    run = common_run(least, similarity)
    width = (run + 1) // 2
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("string").cast("binary").alias("text"))
    texts = texts.filter("id is not null")

    def chosen(batches):
        for batch in slices(batches):
            keys, ids, places, repeats = [], [], [], []
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                shingles = shingle_hashes(word_list(text.lower()), WIDTH) if text else ()
                if len(shingles) >= least:
                    at, hashes, again = anchors(shingles, run)
                    # Six bytes tell anchors apart; rare mistakes are seen in the comparison.
                    keys.append((hashes >> np.uint64(16)).view(np.int64))
                    ids.append(np.full(len(at), doc))
                    places.append(at.astype(np.int32))
                    repeats.append(again)
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (keys, ids, places, repeats)],
                                                 names=["key", "id", "at", "repeats"])

    meet = W.partitionBy("key")
    shared = stored(texts.mapInArrow(chosen, "key long, id long, at int, repeats boolean")
                    .withColumn("low", F.min("id").over(meet)).withColumn("high", F.max("id").over(meet))
                    .filter("low < high").drop("high"))
    reach = 2 * least
    pairs = _spans(shared.filter("low < id").withColumnRenamed("low", "hub"), width, reach)
    found = stored(_compared(texts, pairs, least, similarity))

    # Anchors outside the passages found so far, where the first document is not the only earlier one.
    done = found.groupBy("id").agg(F.collect_set(F.struct("start_word", "end_word")).alias("done"))
    others = (shared.filter("low < id and not repeats").withColumn("second", F.min("id").over(meet)).join(done, "id", "left")
              .withColumn("open", F.expr(f"""second < id and not coalesce(exists(done, d ->
                  d.start_word <= at and at + {width + WIDTH - 1} <= d.end_word), false)"""))
              .withColumn("until", F.max(F.when(F.col("open"), F.col("id"))).over(meet)).filter("id <= until"))
    pairs = stored(_spans(_other_hubs(texts, others.select("key", "id", "at", "open"), width, least, similarity), width, reach))
    if pairs.count() <= _FEW_PAIRS:  # then most texts need not be sent
        texts = texts.join(F.broadcast(pairs.select(F.explode(F.array("hub", "id")).alias("id")).distinct()), "id", "left_semi")
    more = _compared(texts, pairs, least, similarity).join(found, found.columns, "left_anti")
    return found.unionByName(more).withColumnRenamed("id", id_col)


def _spans(shared: DataFrame, width: int, reach: int) -> DataFrame:
    """Part of each document that may repeat its ``hub``, in shingles."""
    return shared.groupBy("hub", "id").agg(F.greatest(F.min("at") - reach, F.lit(0)).alias("start"),
                                           (F.max("at") + (width + reach)).alias("end"))


_TILE = 500  # documents of one anchor that a task compares at a time, with as many others


def _other_hubs(texts: DataFrame, others: DataFrame, width: int, least: int, similarity: float) -> DataFrame:
    """For each open anchor an earlier document with the anchor and the passage around it, if there is one.

    The words around an anchor stand for their document.  Equal surroundings are tried once, and large
    groups are compared tile by tile, so no task holds a whole group.
    """
    reach = 2 * least

    def surroundings(batches):
        for batch in slices(batches, 100):
            rows = []
            for doc, text, spots in zip(*(c.to_pylist() for c in batch.columns)):
                words, seen = _short(word_list(text.lower())), {}
                for key, at, is_open in sorted((s["key"], s["at"], s["open"]) for s in spots):
                    start = max(at - reach, 0)
                    around = words[start * _BYTES:(at + width + reach + WIDTH - 1) * _BYTES]
                    row = seen.setdefault((key, is_open, around), [key, doc, at, at, is_open, at - start, around])
                    row[3] = at
                rows += seen.values()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    names = ["key", "id", "at", "last", "open", "place", "words"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int32(), pa.binary()]
    spots = others.groupBy("id").agg(F.collect_list(F.struct("key", "at", "open")).alias("spots"))
    around = stored(texts.join(spots, "id").select("id", "text", "spots")
                    .mapInArrow(surroundings, "key long, id long, at int, last int, open boolean, place int, words binary")
                    .withColumn("hub", F.min("id").over(W.partitionBy("key", F.xxhash64("words")))))
    alike = around.filter("open and hub < id").select("hub", "id", "at", "last")

    rest = around.filter("hub = id").drop("hub")
    sizes = rest.groupBy("key").agg(F.ceil(F.count_if("open") / _TILE).cast("int").alias("rows"),
                                    F.ceil(F.count("*") / _TILE).cast("int").alias("columns")).filter("rows > 0")
    rest = rest.join(sizes, "key").withColumn("part", F.xxhash64("id", "at"))
    asking = rest.filter("open").withColumn("row", F.expr("cast(pmod(part, rows) as int)")).withColumn(
        "column", F.explode(F.expr("sequence(0, columns - 1)")))
    asked = rest.withColumn("open", F.lit(False)).withColumn("column", F.expr("cast(pmod(part, columns) as int)")).withColumn(
        "row", F.explode(F.expr("sequence(0, rows - 1)")))
    tiles = asking.unionByName(asked).select("key", "row", "column", "open", "id", "at", "last", "place", "words")

    def search(batches):
        tile, asked, asking, out = None, [], [], []
        for batch in batches:
            for key, row, column, is_open, *member in zip(*(c.to_pylist() for c in batch.columns)):
                if tile != (key, row, column):
                    out += _tile_hubs(asked, asking, width, least, similarity)
                    tile, asked, asking = (key, row, column), [], []
                (asking if is_open else asked).append(member)
            yield _hub_batch(out)
            out = []
        yield _hub_batch(_tile_hubs(asked, asking, width, least, similarity))

    # Tiles are small but take long, so their partitions must not be merged by size.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = (tiles.repartition(tasks, "key", "row", "column").sortWithinPartitions("key", "row", "column")
            .mapInArrow(search, "hub long, id long, at int, last int").groupBy("id", "at", "last").agg(F.min("hub").alias("hub")))
    both = alike.unionByName(near)
    return both.select("hub", "id", F.explode(F.array("at", "last")).alias("at"))


def _hub_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * 4
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["hub", "id", "at", "last"])


def _may_hold_passage(shared: np.ndarray, place: int, width: int, least: int, similarity: float) -> np.ndarray:
    """Which rows of ``shared`` have enough shared shingles in a run of ``least`` or more around ``place``.

    Where one text leaves the other, both have ``WIDTH - 1`` shingles of their own at least.
    """
    parted = ~shared
    parted[:, 1:] &= shared[:, :-1]
    total = np.cumsum(shared - np.float32(similarity) * (1 + (WIDTH - 1) * parted), 1, dtype=np.float32)
    best = np.maximum.accumulate(np.where(shared, total, -np.inf)[:, ::-1], 1)[:, ::-1]  # of runs that end here or later
    starts = np.arange(place + 1)
    ends = np.maximum(starts + least, place + width) - 1
    starts, ends = starts[ends < shared.shape[1]], ends[ends < shared.shape[1]]
    before = total[:, starts] - np.float32(1 - similarity)  # a run starts with a shared shingle
    return (shared[:, starts] & (best[:, ends] - before >= -1e-3)).any(1)


def _may_be_similar(first: np.ndarray, last: np.ndarray, repeats: np.ndarray, place: int, width: int, least: int,
                    similarity: float) -> np.ndarray:
    """Like :func:`_may_hold_passage`, with the lengths of both passages.

    ``first`` and ``last`` hold each shingle's places in the other texts, or -1; ``repeats`` tells how many
    shingles of both texts stand there again.
    """
    shared, turn = first >= 0, np.arange(first.shape[1])
    total = (1 + similarity) * np.cumsum(shared, 1) - similarity * turn
    best = np.maximum.accumulate(np.where(shared, total - similarity * first, -np.inf)[:, ::-1], 1)[:, ::-1]
    starts = np.arange(place + 1)
    ends = np.maximum(starts + least, place + width) - 1
    starts, ends = starts[ends < len(turn)], ends[ends < len(turn)]
    # Both passages count their first shingle, which they share.
    before = total[:, starts] - similarity * last[:, starts] - (1 - similarity)
    return (shared[:, starts] & (best[:, ends] - before >= -similarity * repeats[:, None] - 1e-6)).any(1)


def _tile_hubs(asked: list, asking: list, width: int, least: int, similarity: float) -> list[tuple]:
    """Hub, id and places for each row of ``asking`` whose passage an earlier row of ``asked`` has.

    Rows hold id, first and last place, place in the words around it, and those words.  Rows with most
    shingles in common are tried first, down to the fewest that a passage can share.
    """
    if not asked or not asking:
        return []
    texts = [_long(a[4]) for a in asked]
    sizes = np.array([len(t) for t in texts])
    values, owners = np.concatenate(texts), np.repeat(np.arange(len(texts)), sizes)
    places = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.lexsort((owners, values))
    values, owners, places = values[order], owners[order], places[order]
    new = np.r_[True, (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])]
    begin = np.flatnonzero(new)
    values, owners, firsts, lasts = values[begin], owners[begin], places[begin], places[np.r_[begin[1:], len(new)] - 1]
    again = sizes - np.bincount(owners, minlength=len(texts))
    ids, indexes, out = np.array([a[0] for a in asked]), {}, []
    for doc, at, until, place, words in asking:
        mine = _long(words)
        x, back = np.unique(mine, return_inverse=True)
        low, high = np.searchsorted(values, x), np.searchsorted(values, x, "right")
        size = high - low
        met = np.repeat(low - np.r_[0, size.cumsum()[:-1]], size) + np.arange(size.sum())
        hits = owners[met]
        common = np.bincount(hits, minlength=len(asked))
        likely = np.flatnonzero((common >= similarity * least) & (ids < doc))
        if len(likely):
            first, last = np.full((2, len(asked), len(x)), -1, np.int32)
            spot = hits, np.repeat(np.arange(len(x)), size)
            first[spot], last[spot] = firsts[met], lasts[met]
            first, last = first[likely][:, back], last[likely][:, back]
            may = _may_hold_passage(first >= 0, place, width, least, similarity)
            may &= _may_be_similar(first, last, again[likely] + len(mine) - len(x), place, width, least, similarity)
            likely = likely[may]
        runs = _runs(mine, least) if len(likely) else None
        for i in likely[np.lexsort((ids[likely], -common[likely]))].tolist():
            if i not in indexes:
                indexes[i] = run_index(texts[i], least)
            if any(a <= place and place + width - 1 <= b for a, b, _ in matching_passages(indexes[i], mine, least, similarity, runs)):
                out.append((int(ids[i]), doc, at, until))
                break
    return out


def _compared(texts: DataFrame, pairs: DataFrame, least: int, similarity: float) -> DataFrame:
    """Passages that the documents of ``pairs`` repeat of their hubs."""
    pairs = stored(pairs)
    shares = pairs.groupBy("hub").agg(F.ceil(F.count("*") / _HUB_SHARE).cast("int").alias("shares"))
    members = pairs.join(shares, "hub").select("hub", F.pmod(F.xxhash64("id"), F.col("shares")).cast("int").alias("share"), "id", "start", "end")
    hubs = shares.select("hub", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.col("hub").alias("id"),
                         F.lit(0).alias("start"), F.lit((1 << 28) - 1).alias("end"))
    members = members.unionByName(hubs)

    def sequences(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                [_short(word_list(t.lower())) if t else b"" for t in batch.column(1).to_pylist()], pa.binary())], names=["id", "words"])

    # A document is sent to each of its originals with the part that may repeat it.
    arrays = texts.mapInArrow(sequences, "id long, words binary")
    parts = members.join(arrays, "id").select("hub", "share", "id", "start", F.expr(
        f"substring(words, start * {_BYTES} + 1, (end - start + {WIDTH}) * {_BYTES})").alias("words"))

    def compare(batches):
        held, first = None, None
        for batch in batches:
            out = []
            for hub, share, doc, start, words in zip(*(c.to_pylist() for c in batch.columns)):
                shingles = _long(words)
                if doc == hub:
                    held, first = (hub, share), run_index(shingles, least)
                elif held == (hub, share):
                    out += [(doc, start + a, start + b + WIDTH, hub, c) for a, b, c in matching_passages(first, shingles, least, similarity)]
            columns = list(zip(*out)) if out else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["id", "start_word", "end_word", "first_id", "first_word"])

    return (parts.repartition("hub", "share").sortWithinPartitions("hub", "share", "id")
            .mapInArrow(compare, "id long, start_word long, end_word long, first_id long, first_word long"))


_BYTES = 3


def _short(words: list[bytes]) -> bytes:
    """Three bytes of each word's hash: five words in a row still tell passages apart in long texts."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "<u8", len(words))
    return np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :_BYTES]).tobytes()


def _long(data: bytes) -> np.ndarray:
    """Hashes of all shingles of the words of :func:`_short`."""
    wide = np.zeros((len(data) // _BYTES, 8), np.uint8)
    wide[:, :_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, _BYTES)
    return combined(wide.view("<u8").ravel(), WIDTH)


_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def cut_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take the passages out of the texts; documents with no words left go.

    Keeps the columns of ``docs``; white space around what stays is kept.
    """
    id_name, spans_name = unused(docs, "__id"), unused(docs, "__spans")
    spans = stored(passages.groupBy(F.col(id_col).alias(id_name)).agg(
        F.sort_array(F.collect_set(F.array("start_word", "end_word"))).alias(spans_name)))

    @F.pandas_udf("string")
    def cut(texts, spans):
        import pandas as pd

        def one(text: str, spans) -> str:
            data = text.encode()
            words = [m.span() for m in _WORD.finditer(data)]
            keep, done = [], 0
            for a, b in spans:
                begin = words[a][0]
                if begin > done:
                    keep.append(data[done:begin])
                done = max(done, words[b][0] if b < len(words) else len(data))
            keep.append(data[done:])
            return b"".join(keep).decode()
        return pd.Series([one(t, s) for t, s in zip(texts, spans)], dtype=object)

    marked = docs.join(spans, F.col(id_col) == F.col(id_name), "left")
    whole = marked.filter(F.col(spans_name).isNull()).select(*docs.columns)
    rest = marked.filter(F.col(spans_name).isNotNull()).withColumn(text_col, cut(F.col(text_col), F.col(spans_name)))
    return whole.unionByName(rest.filter(F.col(text_col).rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns))


def repeated_document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with an earlier document."""
    prepare(spark)
    return repeated_passages(read_table(spark, base_dir, "documents"))
