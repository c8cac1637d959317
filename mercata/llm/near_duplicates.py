"""Groups of documents whose sets of word shingles are nearly the same, without missing a link.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
The search narrows in exact steps:

1. A document can only have a partner if enough of its shingles also occur in other documents.
   Most have none and go no further.
2. Documents with equal sets are one from here on.
3. Two linked sets share one of the rarest shingles of each. Sets are brought together into families along these, so no link leaves a family.
4. Within a family, similar sets form groups. A group stores the union of its shingles, and
   the overlap of a set with that union bounds its overlap with every member. Only groups whose bound reaches
   the threshold are opened and compared set by set, and only as long as the sets are not connected already.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from mercata.llm.components import star_components
from mercata.llm.sharing import in_parts, shared_codes
from mercata.llm.storage import written
from mercata.llm.words import LOWER, Texts, find_words, hash_spans, mix, slices, spans, sum_rows, window_hashes

#: Sets in a group of the token-group matrix.
GROUP = 16
#: Shingles that one task compares; larger families are cut into blocks, and each pair of blocks is a task.
BLOCK_SHINGLES = 2_000_000


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text and the text they belong to. A text of fewer words is one shingle."""
    data = LOWER[texts.data]
    words = find_words(texts)
    codes = hash_spans(data, words.start, words.end)
    found, at = window_hashes(codes, words, width)
    owner = words.owner[at]
    for size in range(1, width):
        short = words.row[:-1][words.per_row == size]
        if len(short):
            whole, place = window_hashes(codes, words, size)
            mine = np.isin(place, short)
            found, owner = np.concatenate((found, whole[mine])), np.concatenate((owner, words.owner[place[mine]]))
    new = ~pd.Series(found ^ mix(owner.astype(np.uint64) + np.uint64(1))).duplicated().to_numpy()
    return found[new], owner[new]


def whole_sets(width: int) -> Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The shingles, the texts they belong to and the size of each set."""

    def extract(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes, owner = shingle_sets(texts, width)
        return codes, owner, np.bincount(owner, minlength=len(texts))

    return extract


def half_of_shingles(width: int) -> Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The shingles in the lower half of all hash values, the same half for every document, and the size of each whole set."""

    whole = whole_sets(width)

    def extract(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes, owner, size = whole(texts)
        low = codes < np.uint64(1 << 63)
        return codes[low] << np.uint64(1), owner[low], size

    return extract


def store_sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The shingle set of each document with a name for the set; only the smallest doc_id of equal sets in a batch keeps the shingles."""

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for texts in slices(batch.column(1), 4 << 20):
                codes, owner, size = in_parts(whole_sets(width), texts)
                codes = codes[np.argsort(owner, kind="stable")]
                row = np.concatenate(([0], np.cumsum(size)))
                own = ids[texts.first : texts.first + len(texts)]
                names = [sum_words(mix(codes ^ np.uint64(seed)), row) for seed in (1, 2)]
                frame = pd.DataFrame({"id": own, "one": names[0], "two": names[1]})
                kept = ~frame.sort_values("id").duplicated(["one", "two"]).sort_index().to_numpy()
                length = np.where(kept, size, 0)
                bounds = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(bounds), pa.array(codes[np.repeat(kept, size)].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own), pa.array(size), *(pa.array(n.view(np.int64)) for n in names), sets],
                    ["doc_id", "size", "one", "two", "shingles"],
                )

    return store


def sum_words(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Sums of 64-bit words, modulo 2**64, over the rows that `row` bounds."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    return total[row[1:]] - total[row[:-1]]


def families(sets: DataFrame, percent: int) -> DataFrame:
    """Brings all sets (doc_id, size, shingles) that may link into one family: rows (node, component), see star_components().

    Of a set's shingles a linked set lacks at most `spare`, so of any spare + 1 shingles it has one. Taking the rarest of each set, in one order for all, makes
    both sides take a common one, and rare shingles lead to few strangers.
    """
    shingles = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1")
    own = Window.partitionBy("doc_id")
    spare = F.col("size") - F.ceil(F.col("size") * percent / 100)
    ranked = shingles.join(common, "shingle").select(
        "doc_id", "shingle", (F.col("size") - F.count("*").over(own)).alias("single"), spare.alias("spare"),
        F.row_number().over(own.orderBy("sets", "shingle")).alias("place"),
    )
    rare = written(ranked.filter("single + place <= spare + 1").select("doc_id", "shingle"))
    first = rare.groupBy("shingle").agg(F.min("doc_id").alias("b"), F.count("*").alias("sets")).filter("sets > 1")
    return star_components(rare.join(first, "shingle").select(F.col("doc_id").alias("a"), "b"))


def link_sets(ids: np.ndarray, codes: np.ndarray, size: np.ndarray, side: np.ndarray, percent: int) -> np.ndarray:
    """For each set the smallest id it is connected with, by comparing groups and then members.

    Set i has the next size[i] of the codes. With sets on two sides, only sets of different sides are compared.
    """
    start = np.cumsum(size) - size
    order = np.argsort(np.minimum.reduceat(mix(codes.view(np.uint64)), start), kind="stable")
    codes = np.unique(codes, return_inverse=True)[1][spans(start[order], size[order])]
    ids, size, side = ids[order], size[order], side[order]
    row = np.concatenate(([0], np.cumsum(size)))
    component = np.arange(len(ids))
    crossing = len(np.unique(side)) > 1
    marked = np.zeros(int(codes.max()) + 1, bool)
    for first in range(0, len(ids), GROUP):
        last = min(first + GROUP, len(ids))
        union = codes[row[first] : row[last]]
        marked[union] = True
        overlap = sum_rows(marked[codes[row[first] :]], row[first:] - row[first])
        marked[union] = False
        least = np.maximum(size[first:], size[first:last].min())
        near = first + np.flatnonzero(100 * overlap >= percent * least)
        for k in range(first, last):
            others = near[(near > k) & (component[near] != component[k])]
            others = others[(100 * size[others] >= percent * size[k]) & (100 * size[k] >= percent * size[others])]
            others = others[side[others] != side[k]] if crossing else others
            if len(others) == 0:
                continue
            mine = codes[row[k] : row[k + 1]]
            marked[mine] = True
            both = sum_rows(marked[codes[spans(row[others], size[others])]], np.concatenate(([0], np.cumsum(size[others]))))
            marked[mine] = False
            linked = others[100 * both >= percent * (size[others] + size[k] - both)]
            if len(linked):
                component[np.isin(component, component[linked])] = component[k]
    named = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(named, component, ids)
    found = np.empty(len(ids), np.int64)
    found[order] = named[component]
    return found


def links(sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect all linked sets (doc_id, size, shingles) of each family."""
    family = families(sets, percent)
    family = written(family.union(family.select("component", "component").distinct()))
    members = sets.join(family, sets.doc_id == family.node).select("doc_id", "size", "shingles", F.col("component").alias("family"))
    weight = sets.join(family, sets.doc_id == family.node).groupBy(F.col("component").alias("family"))
    weight = weight.agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = members.join(weight, "family").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("doc_id", "shingles", "own", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def link(table: pa.Table) -> pa.Table:
        shingles = table["shingles"].combine_chunks()
        ids = table["doc_id"].to_numpy()
        found = link_sets(ids, shingles.flatten().to_numpy(), shingles.value_lengths().to_numpy().astype(np.int64), table["own"].to_numpy(), percent)
        return pa.table({"a": ids[found != ids], "b": found[found != ids]})

    return dealt.groupBy("family", "low", "high").applyInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near duplicates of each document (doc_id, text): rows (doc_id, n_shingles, component_id).

    Texts are compared by their sets of `width`-word shingles, with A to Z in lower case; a text of fewer words is one
    shingle. Two documents link if their sets have a Jaccard similarity of `percent` % or more, and component_id is the smallest doc_id that
    links lead to, the document's own included. Null and empty texts have no shingles and link with nothing. Rows with a null doc_id are left out; a repeated row
    gets a row each time. `docs` has to come from stored files.
    """
    found = written(shared_codes(docs, half_of_shingles(width)).drop("shared"))
    # A partner lacks at most size - ceil(percent % of size) shingles, and all of those may lie in the half that was looked at.
    enough = F.col("n_shared") >= F.col("n_codes") - F.col("size") + F.ceil(F.col("size") * percent / 100)
    hopeful = found.filter((F.col("size") > 0) & enough).select("doc_id")
    texts = docs.select("doc_id", "text").join(hopeful, "doc_id", "left_semi")
    sets = written(texts.mapInArrow(store_sets(width), "doc_id long, size long, one long, two long, shingles array<long>"))
    equal = written(sets.groupBy("one", "two").agg(F.min("doc_id").alias("first")))
    distinct = sets.filter(F.size("shingles") > 0).join(equal.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    component = star_components(links(distinct.select("doc_id", "size", "shingles").dropDuplicates(["doc_id"]), percent))
    members = sets.select("doc_id", "one", "two").join(equal, ["one", "two"]).join(component, F.col("first") == F.col("node"), "left")
    members = members.groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("component_id"))
    return found.join(members, "doc_id", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents (doc_id, text and any other columns) without near duplicates of a smaller doc_id, see near_duplicate_groups().

    Of rows that repeat a doc_id one stays. Rows with a null doc_id all stay, as they cannot be told apart.
    """
    groups = written(near_duplicate_groups(docs, width, percent))
    copies = written(groups.filter("component_id <> doc_id").select("doc_id").distinct())
    single = docs.filter("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.groupBy("doc_id").count().filter("count > 1")
    if not repeated.isEmpty():
        single = single.dropDuplicates(["doc_id"])
    return single.union(docs.filter("doc_id IS NULL"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents of a folder that share 85 % of their four-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), width=4, percent=85)
