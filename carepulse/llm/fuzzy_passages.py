"""Fuzzy repeated passages by collinear chaining of shared word k-mers.

Each text is sampled for seeds: five-word k-mers that their surroundings select, so two copies of a
passage select the same ones. Every seed is matched with its first occurrence in the corpus, which
gives one match per seed however often a passage recurs. Long seeds of 40 words are matched likewise,
so documents that share a long passage meet even if others held its single phrases first. Matches of
two documents that lie in the same order are chained by a Fenwick tree under a gap cost, and the
chains are aligned on the words themselves.

A changed passage can still have had each of its phrases first in another document. So all documents
that hold the same two seeds near each other are matched as well, whoever held them first, unless
passages found before already link them there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.common import checkpointed, read, texts
from carepulse.llm.word_hashes import combine, hash_words, mix, runs, shingles

K = 5
#: One seed at least is taken from every so many neighbouring k-mers.
WINDOW = 12
#: Words of a long seed; every run of MIN_WORDS equal words holds one.
LONG = 40
LONG_WINDOW = 11
#: A seed adds this to a chain's score; each word skipped on either side costs GAP_COST.
SEED_SCORE = 24.0
GAP_COST = 0.5
MIN_WORDS = 50
SIMILARITY = 0.8
#: Words between the first and the last seed of a chain, at least.
SPAN = MIN_WORDS - K - 2 * (WINDOW + K)
#: Words between two seeds that are matched together, at most.
REACH = 64
#: Words beyond a chain's ends that the alignment may add.
MARGIN = 32
#: Words that may be passed over at once, on either side, where a passage grows beyond its chain.
MAX_SKIP = 4
SKIPS = sorted(((x, y) for x in range(MAX_SKIP + 1) for y in range(MAX_SKIP + 1) if x + y),
               key=lambda s: (max(s), abs(s[0] - s[1])))
MATCHES = ["doc_id", "other_id", "places", "others"]
PASSAGE = ["doc_id", "start", "end", "other_id", "other_start", "other_end", "similarity"]
#: Up to so many ids are broadcast; beyond it Spark plans the join by size.
BROADCAST_IDS = 1_000_000
#: About so many pairs of seeds are handed to Spark at once.
BATCH = 100_000
#: About so many passages are cut from one copy of a text.
PARTS = 256


def selected(keys: np.ndarray, owners: np.ndarray, window: int) -> np.ndarray:
    """Places of the least key of each ``window`` neighbouring ones with the same owner.

    Owners stand in order. All keys of an owner who has fewer are one window.
    """
    least, width = np.arange(len(keys)), 1
    while width < window:  # two overlapping windows make a wider one
        step = min(width, window - width)
        a, b = least[:-step], least[step:]
        least, width = np.where(keys[b] < keys[a], b, a), width + step
    least = least[owners[:len(least)] == owners[window - 1:]]
    bounds = np.flatnonzero(np.diff(owners, prepend=-1, append=-1))
    few = np.flatnonzero(np.diff(bounds) < window)
    alone = [low + keys[low:high].argmin() for low, high in zip(bounds[few], bounds[few + 1])]
    return np.unique(np.append(least, np.array(alone, int)))


def repeats(owners: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys that their text held before, and a key of its own for each second, third, ... time.

    By those, the n-th time in one document meets the n-th in another, so a phrase said over and over
    gives matches in a line and not all to one place.
    """
    order = np.lexsort((keys, owners))
    new = np.append(True, (np.diff(owners[order]) != 0) | (keys[order][1:] != keys[order][:-1]))
    places = np.arange(len(order))
    times = places - np.maximum.accumulate(np.where(new[:len(order)], places, 0))
    again = times > 0
    return order[again], mix(keys[order[again]] + times[again].astype(np.uint64))


def seeds(documents: DataFrame) -> DataFrame:
    """(doc_id, place, seed): sampled k-mers of every text, with the place of their first word.

    Seeds of K words are even, those of LONG words odd.
    """
    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            values, ids = rows["text"].tolist(), rows["doc_id"].to_numpy()
            for run in runs(values):
                hashes, counts = hash_words(values[run])
                places, owners = shingles(hashes, counts, K)
                keys = combine(hashes, counts, places, owners, K)
                short = selected(keys, owners, WINDOW)
                n = max(len(keys) - (LONG - K), 0)
                total = np.zeros(n, np.uint64)
                for shift in range(0, LONG, K):
                    total = mix(total * np.uint64(31) + keys[shift:shift + n])
                whole = np.flatnonzero(owners[:n] == owners[LONG - K:])
                long = whole[selected(total[whole], owners[whole], LONG_WINDOW)]
                chosen, first = np.append(short, long), np.cumsum(counts) - counts
                keys = np.append(keys[short], total[long])
                odd = (np.arange(len(chosen)) >= len(short)).astype(np.uint64)
                again, numbered = repeats(owners[chosen], keys)
                chosen = np.append(chosen, chosen[again])
                keys = np.append(keys, numbered) & ~np.uint64(1) | np.append(odd, odd[again])
                yield pd.DataFrame({"doc_id": ids[run][owners[chosen]],
                                    "place": places[chosen] - first[owners[chosen]],
                                    "seed": keys.view(np.int64)})

    return texts(documents).where("doc_id is not null").mapInPandas(
        sample, "doc_id long, place int, seed long")


def chain(places: np.ndarray, others: np.ndarray) -> list[list[int]]:
    """The best chain from each starting match; matches are ordered by place, then other place.

    The Fenwick tree holds, for each prefix of the other text, the best score so far with its gap
    cost taken out, so each match finds its best predecessor in logarithmic time.
    """
    order = np.lexsort((-others, places))  # equal places must not follow one another
    ranks = np.searchsorted(np.unique(others), others) + 1
    size = int(ranks.max()) + 1
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * size
    score, before, root = {}, {}, {}
    for i in order.tolist():
        travel = GAP_COST * float(places[i] + others[i])
        best, at = (-np.inf, -1), int(ranks[i]) - 1
        while at > 0:
            best = max(best, tree[at])
            at &= at - 1
        gain = best[0] - travel
        before[i] = best[1] if gain > 0 else -1
        score[i] = SEED_SCORE + max(gain, 0.0)
        root[i] = root[before[i]] if gain > 0 else i
        at = int(ranks[i])
        while at < size:
            tree[at] = max(tree[at], (score[i] + travel, i))
            at += at & -at
    ends: dict[int, int] = {}
    for i, start in root.items():
        if start not in ends or score[i] > score[ends[start]]:
            ends[start] = i
    chains = []
    for end in ends.values():
        own = []
        while end >= 0:
            own.append(end)
            end = before[end]
        chains.append(own[::-1])
    return chains


def rising_chains(travel: list[int]) -> list[list[int]]:
    """What ``chains`` finds if both places rise from match to match; ``travel`` is their sum.

    The best predecessor is then always the match before, so no tree is needed.
    """
    left, found = list(range(len(travel))), []
    while left:
        rest, start, end, score, best = [], 0, 0, SEED_SCORE, SEED_SCORE
        for n in range(1, len(left)):
            gain = score - GAP_COST * (travel[left[n]] - travel[left[n - 1]])
            if gain > 0:
                score = SEED_SCORE + gain
                if score > best:
                    end, best = n, score
            else:
                found.append(left[start:end + 1])
                rest += left[end + 1:n]
                start, end, score, best = n, n, SEED_SCORE, SEED_SCORE
        found.append(left[start:end + 1])
        left = rest + left[end + 1:]
    return found


def chains(places: np.ndarray, others: np.ndarray) -> list[np.ndarray]:
    """Chains that cover every match; what a best chain leaves out is chained again."""
    order = np.argsort(places)
    x, y = places[order], others[order]
    if (x[1:] > x[:-1]).all() and (y[1:] > y[:-1]).all():
        return [order[c] for c in rising_chains((x + y).tolist())]
    left, found = np.arange(len(places)), []
    while len(left):
        own = [left[c] for c in chain(places[left], others[left])]
        found += own
        left = np.setdiff1d(left, np.concatenate(own))
    return found


def grow(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs (start in a, start in b, words) of equal words from the start of both lists on.

    Changed, added or missing words are passed over if two equal words follow within MAX_SKIP.
    """
    found, i, j = [], 0, 0
    while True:
        both = min(len(a) - i, len(b) - j)
        same = a[i:i + both] == b[j:j + both]
        n = both if same.all() else int(same.argmin())
        if n:
            found.append((i, j, n))
        i, j = i + n, j + n
        for x, y in SKIPS:
            if i + x + 2 <= len(a) and j + y + 2 <= len(b) and a[i + x] == b[j + y] \
                    and a[i + x + 1] == b[j + y + 1]:
                i, j = i + x, j + y
                break
        else:
            return found


def equal_runs(a: np.ndarray, b: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Runs (start in a, start in b, words) of equal words along a chain and beyond its ends.

    ``pairs`` are the chain's places in ``a`` and ``b``. Words between them are compared from both
    sides of each gap.
    """
    (i, j), (p, q) = pairs[0], pairs[-1]
    found = [(i - x - n, j - y - n, n) for x, y, n in grow(a[:i][::-1], b[:j][::-1])][::-1]
    steps = zip(pairs[:-1], pairs[1:])
    if (pairs[:, 0] - pairs[:, 1] == i - j).all() and np.array_equal(a[i:p], b[j:q]):
        found.append((i, j, p - i))  # an exact copy needs no look at each gap
        steps = ()
    for (x, y), (u, v) in steps:
        both = min(u - x, v - y)
        ahead = a[x:x + both] == b[y:y + both]
        if u - x == v - y:
            edges = np.flatnonzero(np.diff(np.concatenate([[False], ahead, [False]])))
            found += [(x + s, y + s, e - s) for s, e in edges.reshape(-1, 2)]
        else:
            back = (a[u - both:u] == b[v - both:v])[::-1]
            first = both if ahead.all() else int(ahead.argmin())
            last = min(both if back.all() else int(back.argmin()), both - first)
            found += [(x, y, first), (u - last, v - last, last)]
    found += [(p + x, q + y, n) for x, y, n in grow(a[p:], b[q:])]
    merged: list[list[int]] = []
    for x, y, n in found:
        if merged and merged[-1][0] + merged[-1][2] == x and merged[-1][1] + merged[-1][2] == y:
            merged[-1][2] += n
        elif n:
            merged.append([x, y, n])
    return np.array(merged, np.int64).reshape(-1, 3)


def passages(runs_: np.ndarray, min_words: int, similarity: float
             ) -> list[tuple[int, int, int, int, int]]:
    """Start and end in each word list, and equal words, of all passages along ``runs_``.

    Takes the longest stretch that is similar enough, then looks at what is left on both sides.
    A stretch starts and ends with two equal words at least.
    """
    found, open_ = [], [runs_[runs_[:, 2] > 0]]
    while open_:
        own = open_.pop()
        if not len(own):
            continue
        x, y, n = own.T
        total, firm, best = np.cumsum(n), n > 1, (0, 0, 0)
        for i in np.flatnonzero(firm):
            longer = np.maximum(x[i:] + n[i:] - x[i], y[i:] + n[i:] - y[i])
            if longer[-1] <= best[0]:
                break
            equal = total[i:] - total[i] + n[i]
            good = np.flatnonzero(firm[i:] & (longer >= min_words) & (equal >= similarity * longer))
            if len(good) and longer[good[-1]] > best[0]:
                best = int(longer[good[-1]]), int(i), int(i + good[-1])
        if best[0]:
            _, i, j = best
            found.append((int(x[i]), int(x[j] + n[j]), int(y[i]), int(y[j] + n[j]),
                          int(n[i:j + 1].sum())))
            open_ += [own[:i], own[j + 1:]]
    return found


def first_matches(sampled: DataFrame) -> DataFrame:
    """(doc_id, place, other_id, other): each seed with the first document that holds it."""
    # Read in order, so each seed is shuffled once and its rows are never held together.
    held = Window.partitionBy("seed").orderBy("doc_id", "place").rowsBetween(
        Window.unboundedPreceding, 0)
    sampled = sampled.withColumn("first", F.first(F.struct("doc_id", "place")).over(held))
    # A long seed counts as two short ones, at its start and at its end.
    shifts = F.when(F.col("seed") % 2 == 0, F.array(F.lit(0))).otherwise(
        F.array(F.lit(0), F.lit(LONG - K)))
    return (sampled.where("doc_id > first.doc_id")
            .select("doc_id", "place", "first", F.explode(shifts).alias("shift"))
            .select("doc_id", (F.col("place") + F.col("shift")).alias("place"),
                    F.col("first.doc_id").alias("other_id"),
                    (F.col("first.place") + F.col("shift")).alias("other")))


def chained_matches(matches: DataFrame) -> DataFrame:
    """Chains of the matches of each two documents; ``long`` ones may belong to a passage."""
    matches = (matches.groupBy("doc_id", "other_id")
               .agg(F.collect_set(F.struct("place", "other")).alias("m"))
               .select("doc_id", "other_id", F.col("m.place").alias("places"),
                       F.col("m.other").alias("others")))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            single = rows["places"].map(len) == 1
            yield rows[single].assign(long=False)
            out = []
            for doc_id, other_id, places, others in rows[~single].itertuples(index=False):
                for own in chains(places, others):
                    x, y = places[own], others[own]
                    out.append((doc_id, other_id, x, y, x[-1] - x[0] >= SPAN))
            yield pd.DataFrame(out, columns=["doc_id", "other_id", "places", "others", "long"])

    return matches.mapInPandas(
        link, "doc_id long, other_id long, places array<int>, others array<int>, long boolean")


def aligned(documents: DataFrame, chains: DataFrame, min_words: int, similarity: float
            ) -> DataFrame:
    """The passages along ``chains``, each with the places of its seeds in both documents.

    The seeds of a chain that lie in none of its passages make a row whose ``end`` is 0. Seeds deep
    inside an exact copy are left out.
    """
    chains = chains.select("*", F.struct(
        "doc_id", "other_id", F.element_at("places", 1), F.element_at("others", 1)).alias("key"))
    sides = chains.select("key", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("doc_id").alias("id"), F.col("places").alias("at")),
        F.struct(F.lit(1).alias("side"), F.col("other_id").alias("id"), F.col("others").alias("at"))
    )).alias("s")).select("key", "s.*")
    # A document that many others repeat is cut in several tasks, a bounded number of parts each.
    many = sides.groupBy("id").count().where(F.col("count") > PARTS)
    group = F.pmod(F.xxhash64("key"), F.ceil(F.coalesce("count", F.lit(1)) / PARTS))
    sides = sides.join(many, "id", "left").groupBy("id", group.alias("group")).agg(
        F.collect_list(F.struct("key", "side", "at")).alias("parts"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for text, parts in zip(rows["text"], rows["parts"]):
                words = hash_words([text])[0]
                for part in parts:
                    low = max(int(part["at"][0]) - MARGIN, 0)
                    own = words[low:int(part["at"][-1]) + K + MARGIN]
                    out.append((list(part["key"].values()), part["side"], low,
                                own.astype(np.uint32).tobytes(), part["at"]))
            keys = [o[0] for o in out]
            yield pd.DataFrame({"a": [k[0] for k in keys], "b": [k[1] for k in keys],
                                "x": [k[2] for k in keys], "y": [k[3] for k in keys],
                                "side": [o[1] for o in out], "low": [o[2] for o in out],
                                "words": [o[3] for o in out], "at": [o[4] for o in out]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for r in rows.itertuples(index=False):
                a, b = (np.frombuffer(w, np.uint32) for w in (r.words, r.words2))
                same = equal_runs(a, b, np.stack([r.at - r.low, r.at2 - r.low2], axis=1))
                loose = np.ones(len(r.at), bool)
                for i, p, j, q, equal in passages(same, min_words, similarity):
                    start, end, share = i + r.low, p + r.low, equal / max(p - i, q - j)
                    own = (r.at >= start) & (r.at + K <= end)
                    loose &= ~own
                    if share == 1:
                        own &= (r.at < start + REACH) | (r.at >= end - REACH)
                    out.append((r.a, start, end, r.b, j + r.low2, q + r.low2, share,
                                r.at[own], r.at2[own]))
                if loose.any():
                    out.append((r.a, 0, 0, r.b, 0, 0, 0.0, r.at[loose], r.at2[loose]))
            yield pd.DataFrame(out, columns=[*PASSAGE, "places", "others"])

    # Texts without a chain stay where they are.
    ids = chains.select(F.explode(F.array("doc_id", "other_id")).alias("doc_id")).distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    chained = texts(documents).join(ids, "doc_id", "left_semi")
    cuts = chained.join(sides, F.col("doc_id") == F.col("id")).select(
        "text", "parts").mapInPandas(
        cut, "a long, b long, x int, y int, side int, low int, words binary, at array<int>")

    def of(side: int, name: str):
        return F.max(F.when(F.col("side") == side, F.col(name)))

    both = cuts.groupBy("a", "b", "x", "y").agg(
        of(0, "low").alias("low"), of(0, "words").alias("words"), of(0, "at").alias("at"),
        of(1, "low").alias("low2"), of(1, "words").alias("words2"), of(1, "at").alias("at2"))
    return both.mapInPandas(
        compare, "doc_id long, start int, end int, other_id long, other_start int, other_end int, "
                 "similarity double, places array<int>, others array<int>")


def thinned(places: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which seeds to keep so that a word said over and over has no more of them than other text."""
    close = np.searchsorted(places, places + 3, side="right") - np.searchsorted(places, places - 3)
    keep = close < 5
    dense = np.flatnonzero(~keep)
    if len(dense):
        keep[dense[selected(mix(keys[dense]), np.zeros(len(dense), int), WINDOW)]] = True
    return keep


def neighbours(chains: DataFrame, checked: DataFrame) -> DataFrame:
    """Every two seeds near each other in a document that others hold as well, under one key.

    ``root`` is the earliest document that a passage found so far links with both places, or else
    the document itself. Where that passage is an exact copy, the earlier document stands for both.
    """
    matches = (chains.where("not long").select(F.lit(True).alias("loose"), *MATCHES)
               .union(checked.select(F.expr("end = 0"), *MATCHES))
               .select("loose", "doc_id", "other_id", F.inline(F.arrays_zip("places", "others"))))
    # The first place of a seed stands for it. If passages link all its holders, nothing is left.
    seed = F.xxhash64("other_id", "others")
    left = matches.where("loose").select("other_id", "others").distinct()
    matches = matches.join(left, ["other_id", "others"], "left_semi")
    held = matches.select(F.inline(F.array(
        F.struct("doc_id", F.col("places").alias("place"), seed.alias("seed")),
        F.struct(F.col("other_id").alias("doc_id"), F.col("others").alias("place"),
                 seed.alias("seed")))))
    held = held.groupBy("doc_id").agg(F.collect_set(F.struct("place", "seed")).alias("s"))
    known = checked.where("end > 0").groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end", "other_id", "similarity")).alias("p"))

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["key", "doc_id", "x", "y", "root"]
        for rows in batches:
            out, total = [], 0
            for r in rows.itertuples(index=False):
                order = np.lexsort((r.seed, r.place))
                order = order[np.sort(np.unique(r.seed[order], return_index=True)[1])]
                places, seeds_ = r.place[order], r.seed[order].view(np.uint64)
                keep = thinned(places, seeds_)
                places, seeds_ = places[keep], seeds_[keep]
                low = np.searchsorted(places, places + SPAN)
                sizes = np.searchsorted(places, places + REACH, side="right") - low
                i = np.repeat(np.arange(len(places)), sizes)
                j = np.arange(len(i)) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
                if not len(i):
                    continue
                x, y = places[i], places[j]
                root, new = np.full(len(i), r.doc_id), np.ones(len(i), bool)
                if r.start is not None:
                    for start, end, other_id, share in zip(r.start, r.end, r.other_id, r.similarity):
                        # Pairs are in the order of their first place.
                        a, b = np.searchsorted(x, [start, end])
                        within = y[a:b] + K <= end
                        root[a:b][within] = np.minimum(root[a:b][within], other_id)
                        if share == 1:
                            new[a:b][within] = False
                keys = mix(seeds_[i] * np.uint64(31) + seeds_[j]).view(np.int64)
                out.append((keys[new], np.full(new.sum(), r.doc_id), x[new], y[new], root[new]))
                total += len(i)
                if total >= BATCH:
                    yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*out)))))
                    out, total = [], 0
            if out:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*out)))))

    return held.join(known, "doc_id", "left").select(
        "doc_id", "s.place", "s.seed", "p.start", "p.end", "p.other_id", "p.similarity"
    ).mapInPandas(pair, "key long, doc_id long, x int, y int, root long")


def other_matches(near: DataFrame) -> DataFrame:
    """Matches of all documents that hold two seeds near each other and have different roots.

    The documents outside a key's largest root meet all documents of the key.
    """
    near = checkpointed(near)
    shared = near.groupBy("key", "root").count().groupBy("key").agg(
        F.max_by("root", F.struct("count", "root")).alias("main"),
        F.count("*").alias("roots")).where("roots > 1").select("key", "main")
    near = checkpointed(near.join(shared, "key"))
    outer = near.where("root != main").select("key", *(F.col(c).alias(f"{c}2")
                                                       for c in ("doc_id", "x", "y", "root")))
    # Two documents outside the largest root meet twice and are taken once.
    pairs = near.join(outer, "key").where(
        "root != root2 and doc_id != doc_id2 and (root = main or doc_id > doc_id2)")
    later = F.col("doc_id") > F.col("doc_id2")

    def match(c: str):
        return F.struct(F.when(later, F.col(c)).otherwise(F.col(f"{c}2")).alias("place"),
                        F.when(later, F.col(f"{c}2")).otherwise(F.col(c)).alias("other"))

    return pairs.select(F.greatest("doc_id", "doc_id2").alias("doc_id"),
                        F.least("doc_id", "doc_id2").alias("other_id"),
                        F.inline(F.array(match("x"), match("y"))))


def find_passages(documents: DataFrame, min_words: int = MIN_WORDS,
                  similarity: float = SIMILARITY) -> DataFrame:
    """Passages of documents that an earlier document (by doc_id) holds almost word for word.

    Returns doc_id, start and end (in words), other_id, other_start, other_end and similarity: equal
    words over the longer side. Null and empty texts have no passages, nor have rows without doc_id.
    Documents that repeat the same passage are each linked with an earlier one, not all with all.
    """
    chains = checkpointed(chained_matches(first_matches(seeds(documents))))
    checked = checkpointed(aligned(documents, chains.where("long"), min_words, similarity))
    found = checked.where("end > 0").select(*PASSAGE)
    rest = checkpointed(chained_matches(other_matches(neighbours(chains, checked))).where("long"))
    more = aligned(documents, rest, min_words, similarity).where("end > 0").select(*PASSAGE)
    a, b = more.alias("a"), found.alias("b")
    known = F.expr("a.doc_id = b.doc_id and a.other_id = b.other_id and a.start >= b.start "
                   "and a.end <= b.end")
    return found.union(a.join(b, known, "left_anti").distinct())


def fuzzy_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat from earlier ones, with small changes."""
    return find_passages(read(spark, folder, "documents"))
