"""Documents that share most of their word n-grams.

Two documents link when their sets of distinct n-grams have a Jaccard
similarity of at least ``percent`` hundredths, tested in whole numbers.

1. Equal sets are one set from here on, represented by their smallest id.
2. Each sorted set is cut into runs at places that follow from its size alone.
   Linked sets differ in so few n-grams that some runs are equal, one of them
   among those that ``run_keys`` picks in both. Sets with a common run form
   families, so no link is missed. A run holds several n-grams, rare ones if
   possible: common words or a shared passage rarely bring unrelated texts
   together, however many there are.
3. Short sketches part a family's sets into groups between which no link is
   possible. A group's sets, most frequent n-gram first, go into a prefix tree. Each
   set walks the tree, counting its overlap once for all sets that begin
   alike, and leaves out branches whose remaining length cannot reach the
   similarity and branches it is already connected with.
4. The links found give the components.

A family above ``BLOCK`` n-grams is split and each two parts meet in a task.

Defined results: a null text or one without words has no n-grams and links
with nothing; with fewer words than n, the whole sequence is one n-gram; a
null id is left alone; rows that share an id and a text count as one.
"""

from __future__ import annotations

from bisect import bisect
from collections import Counter
from collections.abc import Collection, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.components import components
from postpulse.llm.id_filter import may_be_in
from postpulse.llm.texts import stored, table, text_of

WORDS = 5
PERCENT = 80
BLOCK = 1_000_000
# Under this similarity, runs would hold too few n-grams to tell texts apart.
LEAST_FOR_RUNS = 75
SAMPLE = 0.01
FREQUENT = 1 << 17
SKETCH = 1 << 13
ODD = np.uint64(0x9E3779B97F4A7C15)
# Sizes at which a new way to cut sets begins, each a third above the last.
STEPS = [1]
while STEPS[-1] < 1 << 40:
    STEPS.append(max(STEPS[-1] + 1, STEPS[-1] * 4 // 3))
SETS = "id bigint, n bigint, sum bigint, mix bigint, runs array<bigint>"


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def ngram_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text. Only A to Z are put in
    lower case, and only ASCII white space parts words."""
    split = [text.encode("utf-8", "surrogatepass").lower().split() for text in texts]
    flat = np.array([w for s in split for w in s], dtype=object)
    hashes = pd.util.hash_array(flat) if len(flat) else np.zeros(0, dtype="uint64")
    sets, start = [], 0
    for s in split:
        h = hashes[start : start + len(s)]
        start += len(s)
        width = min(words, len(s))
        grams = np.full(len(s) - width + 1 if width else 0, width, dtype="uint64")
        for k in range(width):
            grams = mixed(grams * ODD + h[k : k + len(grams)])
        sets.append(np.unique(grams))
    return sets


def run_keys(grams: np.ndarray, percent: int, frequent: np.ndarray) -> list[int]:
    """Hashes of runs of the sorted set; two sets that reach the similarity
    always share one. ``frequent`` holds those n-grams of the set that many
    texts have.

    The larger set of a pair says how both are cut, so a set is cut in each way
    that a partner may ask for. If d n-grams differ, at most d runs do. Runs
    with many rare n-grams come first, in the same order in both sets, so the
    first of the equal runs is among the first d + 1 of either. At a low
    similarity the rarest single n-grams serve instead.
    """
    n, late = len(grams), np.isin(grams, frequent)
    if percent < LEAST_FOR_RUNS:
        return mixed(np.concatenate([grams[~late], grams[late]])[: (100 - percent) * n // 100 + 1]).view("int64").tolist()
    largest, keys = 100 * n // percent, []
    sums, rare = (np.concatenate([x[:1] * 0, np.cumsum(x)]) for x in (grams, (~late).astype("int64")))
    for step in range(bisect(STEPS, n), bisect(STEPS, largest) + 1):
        most = STEPS[step] - 1
        apart = 2 * most * (100 - percent) // (100 + percent)
        runs = np.uint64(apart + apart // 4 + 2)
        places = np.arange(runs + np.uint64(1), dtype="uint64")
        ends = np.searchsorted((grams >> np.uint64(32)) * runs >> np.uint64(32), places)
        first = np.argsort(rare[ends[:-1]] - rare[ends[1:]], kind="stable")
        first = first[: (n + min(most, largest)) * (100 - percent) // (100 + percent) + 1]
        whole = (sums[ends[1:]] - sums[ends[:-1]])[first]
        keys += mixed(mixed(whole + places[first]) * ODD + np.uint64(step)).view("int64").tolist()
    return keys


def describe(batches: Iterator[pd.DataFrame], words: int, percent: int, frequent: Collection[int]) -> Iterator[pd.DataFrame]:
    # A few other n-grams count as frequent too: any fixed choice gives the same links.
    often = np.zeros(1 << 22, dtype=bool)
    often[np.fromiter(frequent, dtype="uint64", count=len(frequent)) >> np.uint64(42)] = True
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at : at + 500]
            rows = []
            for id_, grams in zip(part.id, ngram_sets(list(part.text), words)):
                sums = [int(x.sum(dtype="uint64").astype("int64")) for x in (grams, mixed(grams * ODD))]
                late = grams[often[grams >> np.uint64(42)]]
                rows.append((id_, len(grams), *sums, run_keys(grams, percent, late) if len(grams) else []))
            yield pd.DataFrame(rows, columns=["id", "n", "sum", "mix", "runs"])


def list_ngrams(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            sets = ngram_sets(list(batch.text.iloc[at : at + 500]), words)
            yield pd.DataFrame({"gram": np.concatenate(sets).view("int64")})


def frequent_ngrams(texts: DataFrame, words: int) -> frozenset[int]:
    """Up to ``FREQUENT`` n-grams that several texts of a sample hold. They only
    say which runs to compare first: any choice gives the same links, this one
    smaller families."""
    grams = texts.select("text").sample(SAMPLE, seed=1).mapInPandas(partial(list_ngrams, words=words), "gram bigint")
    often = grams.groupBy("gram").count().filter("count > 2").orderBy(F.desc("count"), "gram").limit(FREQUENT)
    return frozenset(often.select("gram").toPandas().gram.to_numpy(dtype="int64").view("uint64").tolist())


class Node:
    """A run of n-grams that some sets share, and the sets that go on below."""

    __slots__ = ("run", "below", "least", "most", "item", "some", "alike")

    def __init__(self, run: list[int], size: int, some: int) -> None:
        self.run, self.below, self.least, self.most = run, {}, size, size
        self.item, self.some, self.alike = None, some, True


def tree_links(sets: list[list[int]], percent: int) -> list[tuple[int, int]]:
    """Links that connect what the similarity connects among ``sets``, which
    are distinct and sorted in one order."""
    root, parent, links = Node([], 0, 0), list(range(len(sets))), []

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for item, own in enumerate(sets):
        n = len(own)
        walk = [(child, 0, 0, 0) for child in root.below.values()]
        while walk:
            node, at, same, depth = walk.pop()
            if node.most * 100 < percent * n or n * 100 < percent * node.least or node.alike and top(node.some) == top(item):
                continue
            run = node.run
            # So many n-grams of a set below may be missing from this one.
            spare = node.most - -(-percent * (n + node.least) // (100 + percent))
            if own[at : at + len(run)] == run:
                at, same = at + len(run), same + len(run)
            else:
                lost = depth - same
                for gram in run:
                    if lost > spare:
                        break
                    while at < n and own[at] < gram:
                        at += 1
                    if at < n and own[at] == gram:
                        at, same = at + 1, same + 1
                    else:
                        lost += 1
                if lost > spare:
                    continue
            depth += len(run)
            reach = same + min(n - at, node.most - depth)
            if (100 + percent) * reach < percent * (n + node.least):
                continue
            if node.item is not None and 100 * same >= percent * (n + depth - same) and top(node.item) != top(item):
                links.append((node.item, item))
                parent[top(node.item)] = top(item)
            walk += [(child, at, same, depth) for child in node.below.values()]
        node, at = root, 0
        while True:
            node.least, node.most = min(node.least, n), max(node.most, n)
            node.alike = node.alike and top(node.some) == top(item)
            child = node.below.get(own[at]) if at < n else None
            if child is None:
                break
            run, shared = child.run, 0
            if own[at : at + len(run)] == run:
                shared = len(run)
            else:
                while at + shared < n and own[at + shared] == run[shared]:
                    shared += 1
                upper = Node(run[:shared], child.least, child.some)
                upper.most, upper.alike = child.most, child.alike
                child.run = run[shared:]
                upper.below[run[shared]] = child
                node.below[run[0]] = upper
                child = upper
            node, at = child, at + shared
        if at < n:
            leaf = node.below[own[at]] = Node(own[at:], n, item)
            leaf.item = item
        else:
            node.item = item
    return links


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bits for each set: whether an odd number of its n-grams falls
    on each place. Two sets differ in at least as many n-grams as bits."""
    longest = max(map(len, sets))
    bits = min(max(1 << (2 * longest).bit_length(), 256), SKETCH)
    odd = [np.packbits((np.bincount((g % np.uint64(bits)).astype("int64"), minlength=bits) & 1).astype(bool)) for g in sets]
    return np.stack(odd).view("uint64")


def close_groups(sets: list[np.ndarray], percent: int) -> Iterator[list[int]]:
    """Groups of two or more ``sets``, by their places, that hold all links:
    between groups, lengths or sketches show that none reaches the similarity."""
    order = np.argsort([len(g) for g in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    bits = sketches([sets[i] for i in order])
    while len(order):
        group, ahead = [], [(order[0], sizes[0], bits[0])]
        order, sizes, bits = order[1:], sizes[1:], bits[1:]
        while ahead:
            item, n, own = ahead.pop()
            group.append(int(item))
            low, high = np.searchsorted(sizes, [-(-percent * n // 100), 100 * n // percent + 1])
            apart = np.bitwise_count(bits[low:high] ^ own).sum(axis=1, dtype="int64")
            near = low + np.flatnonzero(apart * (100 + percent) <= (100 - percent) * (sizes[low:high] + n))
            if len(near):
                ahead += zip(order[near], sizes[near], bits[near])
                order, sizes, bits = (np.delete(x, near, axis=0) for x in (order, sizes, bits))
        if len(group) > 1:
            yield sorted(group)


def join_families(batches: Iterator[pd.DataFrame], words: int, percent: int) -> Iterator[pd.DataFrame]:
    """Links within each group of consecutive rows of one family part."""
    rows = ((tuple(r[:3]), r[3], grams) for b in batches for at in range(0, len(b), 500) for r, grams in zip(
        b.iloc[at : at + 500][["family", "i", "j", "id"]].itertuples(index=False), ngram_sets(list(b.text.iloc[at : at + 500]), words)))
    for _, group in groupby(rows, key=lambda r: r[0]):
        members = {id_: grams for _, id_, grams in group}
        ids, sets = list(members), list(members.values())
        for near in close_groups(sets, percent):
            own = [sets[i].tolist() for i in near]
            often = Counter(g for grams in own for g in grams)
            rank = {g: k for k, (g, _) in enumerate(sorted(often.items(), key=lambda x: (-x[1], x[0])))}
            found = tree_links([sorted(map(rank.__getitem__, grams)) for grams in own], percent)
            if found:
                yield pd.DataFrame([(ids[near[a]], ids[near[b]]) for a, b in found], columns=["a", "b"])


def link_documents(docs: DataFrame, id_: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``id``, ``n`` (size of the n-gram set) and ``component`` (smallest id
    reachable by links) for each row of ``docs``."""
    texts = docs.select(F.col(id_).cast("long").alias("id"), text_of(text).alias("text"))
    describing = partial(describe, words=words, percent=percent, frequent=frequent_ngrams(texts, words))
    sets = stored(texts.mapInPandas(describing, SETS), "ngram-sets")
    same = ["n", "sum", "mix"]
    usable = sets.filter("n > 0 AND id IS NOT NULL")
    classes = stored(usable.groupBy(*same).agg(F.min("id").alias("first")), "ngram-classes")

    # One shuffle brings equal runs together; each set links to the first.
    firsts, _ = may_be_in(usable.select("id", "runs"), F.col("id"), classes.select(F.col("first").alias("id")))
    keyed = firsts.select(F.col("id").alias("a"), F.explode("runs").alias("run")).repartition("run")
    least = keyed.groupBy("run").agg(F.min("a").alias("b"), F.count("*").alias("sets")).filter("sets > 1").drop("sets")
    families = components(keyed.join(least, "run").select("a", "b").filter("a != b")).withColumnRenamed("component", "family")

    sized = families.join(classes.select(F.col("first").alias("id"), "n"), "id")
    parts = sized.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("parts"))
    placed = sized.join(parts, "family").withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    meeting = placed.select("id", "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    likely, _ = may_be_in(texts, F.col("id"), families.select("id"))
    grouped = likely.join(meeting, "id").repartition("family", "i", "j").sortWithinPartitions("family", "i", "j", "id")
    links = grouped.mapInPandas(partial(join_families, words=words, percent=percent), "a bigint, b bigint")

    joined = components(links).withColumnRenamed("id", "first")
    named = classes.join(joined, "first", "left").withColumn("component", F.coalesce("component", "first")).drop("first")
    return sets.drop("runs").join(named, same, "left").select("id", "n", F.coalesce("component", "id").alias("component"))


def keep_first(docs: DataFrame, id_: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each component, that of its smallest id. Rows
    with a null id stay."""
    linked = link_documents(docs, id_, text).filter("id IS NOT NULL").groupBy("id").agg(F.min("component").alias("component"), F.count("*").alias("rows"))
    linked = stored(linked, "linked")
    number = F.col(id_).cast("long")
    # Only rows that may have to go are shuffled.
    doubtful, sure = may_be_in(docs, number, linked.filter("id != component OR rows > 1").select("id"))
    # A name longer than all column names together is none of them.
    first = "_".join(["first", *docs.columns])
    kept = doubtful.join(linked.filter("id = component").select(F.col("id").alias(first)), number == F.col(first), "left_semi")
    return sure.unionByName(kept.dropDuplicates([id_]))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose three-word n-grams agree in nine parts of ten."""
    linked = link_documents(table(spark, folder, "documents"), words=3, percent=90)
    return linked.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
