"""The best documents for every item of a query set, by a dual-tree search.

Documents and items are vectors with one coordinate per query term; a score is
their product. Items stand in a hierarchy whose nodes hold the greatest value
of each coordinate below them, and so do the documents of a batch. The product
of two nodes bounds the score of every pair below them. If it is lower than
the weakest score that any of the node's items still has among its best, the
whole batch of pairs is passed over. The results are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import batched
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.llm.text import documents, map_batches, plain_words, stored, texts
from tierline.sources.tables import read_table

BEST = 10
#: Items searched for in one pass over the document vectors.
ITEMS_AT_ONCE = 20_000
#: One document in so many is searched first, to know scores that the others must reach.
SCOUTS = 64
_LEAF_ITEMS, _LEAF_DOCS, _CHILDREN, _GROUP_DOCS = 16, 64, 8, 4096
_NO_ID = np.iinfo(np.int64).max
_FOUND = "item int, item_id long, doc_id long, score long"


class ItemTree:
    """Items by their terms, in leaves of items with the same rarest terms, under nodes with the union of their children's terms.

    An item's coordinate is the term's weight, the same in all items that have
    the term, so this weight is also the greatest value in a node."""

    def __init__(self, items: list[tuple[int | None, np.ndarray]], weights: np.ndarray) -> None:
        rarest = lambda item: sorted(zip(weights[item[1]], item[1]), reverse=True)
        items = sorted(items, key=rarest)
        self.ids = [item_id for item_id, _ in items]
        self.terms = len(weights)
        self.rarity = np.argsort(np.argsort(weights, kind="stable"))
        nodes, self.leaves = [], []
        for at, leaf in enumerate(batched(items, _LEAF_ITEMS)):
            terms = np.unique(np.concatenate([own for _, own in leaf]))
            values = np.zeros((len(leaf), len(terms)))
            for row, (_, own) in zip(values, leaf):
                row[np.searchsorted(terms, own)] = weights[own]
            self.leaves.append(values)
            nodes.append((at * _LEAF_ITEMS, at * _LEAF_ITEMS + len(leaf), terms, weights[terms].astype(float)))
        self.levels = [nodes]
        while len(nodes) > 1:
            unions = [(under[0][0], under[-1][1], np.unique(np.concatenate([node[2] for node in under]))) for under in batched(nodes, _CHILDREN)]
            nodes = [(first, end, terms, weights[terms].astype(float)) for first, end, terms in unions]
            self.levels.append(nodes)


class Search:
    """The best documents so far for each item of a tree. `least` are scores that they must reach at any rate."""

    def __init__(self, tree: ItemTree, least: np.ndarray, best: int) -> None:
        self.tree, self.least = tree, np.maximum(least, 1)
        self.scores, self.docs = np.zeros((len(tree.ids), best), np.int64), np.full((len(tree.ids), best), _NO_ID)

    def add(self, doc_ids: np.ndarray, owner: np.ndarray, term: np.ndarray, value: np.ndarray) -> None:
        """Search a group of documents, given as the non-zero coordinates of their vectors."""
        # Documents with the same rarest term are likely alike and come under one node.
        rarest = np.full(len(doc_ids), -1)
        np.maximum.at(rarest, owner, self.tree.rarity[term])
        order = np.argsort(rarest, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.doc_ids, self.at, self.term, self.value = doc_ids[order], place[owner], term, value.astype(float)
        by_place = np.argsort(self.at, kind="stable")
        self.at, self.term, self.value = self.at[by_place], self.term[by_place], self.value[by_place]
        most = np.zeros((-(-len(order) // _LEAF_DOCS), self.tree.terms))
        np.maximum.at(most.reshape(-1), self.at // _LEAF_DOCS * self.tree.terms + self.term, self.value)
        self.most = [most]
        while len(most) > 1:
            most = np.maximum.reduceat(most, np.arange(0, len(most), _CHILDREN))
            self.most.append(most)
        top = len(self.tree.levels) - 1
        self._descend(len(self.most) - 1, 0, top, range(len(self.tree.levels[top])))

    def _descend(self, doc_level: int, doc_node: int, item_level: int, item_nodes: range | list[int]) -> None:
        """Search a node of documents for some nodes of items, opening first the items' side, then the documents'."""
        most, nodes = self.most[doc_level][doc_node], self.tree.levels[item_level]
        open_nodes = []
        for i in item_nodes:
            first, end, terms, weights = nodes[i]
            if most[terms] @ weights >= self.least[first:end].min():
                open_nodes.append(i)
        if not open_nodes:
            return
        if item_level:
            below = len(self.tree.levels[item_level - 1])
            self._descend(doc_level, doc_node, item_level - 1, [c for i in open_nodes for c in range(i * _CHILDREN, min(below, (i + 1) * _CHILDREN))])
        elif doc_level:
            for child in range(doc_node * _CHILDREN, min(len(self.most[doc_level - 1]), (doc_node + 1) * _CHILDREN)):
                self._descend(doc_level - 1, child, 0, open_nodes)
        else:
            self._score(doc_node, open_nodes)

    def _score(self, leaf: int, item_leaves: list[int]) -> None:
        """Score all pairs of a leaf of documents and some leaves of items. Sums stay far below 2**53, so doubles are exact."""
        first = leaf * _LEAF_DOCS
        ids = self.doc_ids[first : first + _LEAF_DOCS]
        own = slice(*np.searchsorted(self.at, (first, first + _LEAF_DOCS)))
        vectors = np.zeros((self.tree.terms, len(ids)))
        vectors[self.term[own], self.at[own] - first] = self.value[own]
        for i in item_leaves:
            start, _, terms, _ = self.tree.levels[0][i]
            scores = (self.tree.leaves[i] @ vectors[terms]).astype(np.int64)
            for item, found in enumerate(scores, start):
                weakest, last = self.scores[item, -1], self.docs[item, -1]
                better = np.flatnonzero((found >= self.least[item]) & ((found > weakest) | (ids < last)))
                if len(better):
                    self._keep(item, found[better], ids[better])

    def _keep(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[item], scores), np.append(self.docs[item], ids)
        order = np.lexsort((ids, -scores))[: self.scores.shape[1]]
        self.scores[item], self.docs[item] = scores[order], ids[order]
        self.least[item] = max(self.least[item], self.scores[item, -1])

    def found(self) -> pa.RecordBatch:
        item, place = np.nonzero(self.scores)
        docs = self.docs[item, place]
        columns = [pa.array(item, pa.int32()), pa.array([self.tree.ids[i] for i in item], pa.int64()), pa.array(docs, mask=docs == _NO_ID), pa.array(self.scores[item, place])]
        return pa.RecordBatch.from_arrays(columns, ["item", "item_id", "doc_id", "score"])


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the value of every element of a list column."""
    return np.repeat(np.arange(len(column)), column.value_lengths().to_numpy()), column.flatten().to_numpy()


def best_in(vectors: DataFrame, tree: ItemTree, least: np.ndarray, n_docs: int, n_terms: int, best: int) -> DataFrame:
    """Each partition's best documents for every item, one search per partition."""
    shared = vectors.sparkSession.sparkContext.broadcast((tree, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(*shared.value, best)
        for batch in batches:
            for at in range(0, batch.num_rows, _GROUP_DOCS):
                group = batch.slice(at, _GROUP_DOCS)
                owner, term = _lists(group["terms"])
                _, count = _lists(group["counts"])
                length = 10 + 90 * group["n"].to_numpy() * n_docs // max(n_terms, 1)
                ids = group["doc_id"].fill_null(_NO_ID).to_numpy()
                search.add(ids, owner, term, 1_000_000_000 * count // (1000 * count + 8 * length[owner]))
        yield search.found()

    return vectors.mapInArrow(run, _FOUND)


def vectors_of(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, the number of all its terms, and the query terms among them with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, terms, counts = [], [], []
        for text in batch["text"].to_pylist():
            words = plain_words(text)
            found = Counter(map(shared.value.get, words))
            found.pop(None, None)
            sizes.append(len(words))
            terms.append(list(found))
            counts.append(list(found.values()))
        columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    return map_batches(texts(docs), work, "doc_id long, n long, terms array<int>, counts array<long>")


def search(docs: DataFrame, items: DataFrame, best: int = BEST, at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """The `best` documents (doc_id, text) for every item (item_id, text): item_id, rank, doc_id, score.

    A term counts once in an item. It weighs more the fewer documents have it,
    and adds more the more often a document has it and the shorter that is.
    Equal scores go by doc_id, NULL last. Items and documents without terms
    find and are found by nothing. Equal item rows count as one; items that
    share only the item_id are searched each for itself, and so are documents.

    The terms of all items are held in memory by each worker, the items
    themselves `at_once` at a time; documents are read as texts only once."""
    asked = [(row.item_id, set(plain_words(row.text.encode()))) for row in items.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct().toLocalIterator()]
    number = {term: i for i, term in enumerate(sorted(set().union(*(own for _, own in asked))))}
    vectors = stored(vectors_of(docs, number), "search")
    n_docs, n_terms = vectors.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    found_in = np.zeros(len(number), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        found_in[row.term] = row["count"]
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in found_in.tolist()], np.int64)
    asked = [(item_id, np.array(sorted(number[term] for term in own))) for item_id, own in asked if own]
    parts = []
    for part in batched(asked, at_once):
        tree = ItemTree(list(part), weights)
        scouts = best_in(vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(SCOUTS)) == 0), tree, np.zeros(len(tree.ids), np.int64), n_docs, n_terms, best)
        least = np.zeros(len(tree.ids), np.int64)
        for row in _ranked(scouts, best).where(F.col("rank") == best).toLocalIterator():
            least[row.item] = row.score
        parts.append(_ranked(best_in(vectors, tree, least, n_docs, n_terms, best), best))
    if not parts:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = parts[0]
    for more in parts[1:]:
        found = found.union(more)
    return found.select("item_id", "rank", "doc_id", "score")


def _ranked(found: DataFrame, best: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", place).where(F.col("rank") <= best)


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(documents(spark, folder), read_table(spark, folder, "benchmark"))
