"""Toxic texts by a small convolutional network over hashed words.

Every word is the sum of two embeddings, one for the word and one for its
first letters, each picked by hash. Filters over one, two and three words slide
along the text, and each reports its strongest response anywhere in it, so a
single insult in a long text counts in full. Networks are trained
in numpy on portions of all labelled texts and averaged; the output is shifted
for each language, told by stop words, so that 0.7 separates the two classes best.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.quality import STOP_WORDS
from tierline.llm.text import documents, map_batches, map_rows, plain_words, remainder, texts
from tierline.sources.tables import read_table

#: About how many labelled documents one task trains a network on.
PORTION_DOCS = 8000
THRESHOLD = 0.7
BUCKETS, PREFIX, SIZE, FILTERS, WIDTHS = 1 << 16, 4, 8, 8, (1, 2, 3)
_STEPS = 30_000
_EACH = np.arange(FILTERS)
_PART = 1 << 16
_CACHED = 500_000
#: Networks that one task averages.
_ADDED = 16
#: Parts that a portion is calibrated in, and examples that the common dividing line counts for in each language.
_FOLDS, _PRIOR = 3, 20
_STOPS = {lang: frozenset(w.encode() for w in words) for lang, words in STOP_WORDS.items()}


class _Buckets(dict):
    """Hash buckets of a word and its prefix, as one number; computed once per word."""

    def __missing__(self, word: bytes) -> int:
        prefix = word.decode()[:PREFIX].encode()
        found = crc32(word) % BUCKETS * BUCKETS + crc32(prefix) % BUCKETS
        if len(self) < _CACHED:
            self[word] = found
        return found


_buckets = _Buckets()


def encode(text: str) -> tuple[np.ndarray, str]:
    """The text's words as bucket numbers, and the language whose stop words it uses most."""
    words = plain_words(text.lower().encode())
    used = set(words)
    return np.array(list(map(_buckets.__getitem__, words)), np.int64), max(_STOPS, key=lambda lang: len(_STOPS[lang] & used))


class ToxicityModel:
    """The network; `shifts` holds each language's correction."""

    def __init__(self, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        self.words, self.prefixes = (random.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32) for _ in range(2))
        self.filters = [random.normal(0, 0.3, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.out = random.normal(0, 0.1, len(WIDTHS) * FILTERS).astype(np.float32)
        self.offset = np.float32(-1)
        self.shifts: dict[str, float] = {}
        #: How many texts it has learned from.
        self.learned = 0

    def _embed(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The embedded words at these places; zeros stand behind the end of the text."""
        inside = at < len(codes)
        found = codes[np.where(inside, at, 0)] if len(codes) else np.zeros(len(at), np.int64)
        return (self.words[found // BUCKETS] + self.prefixes[found % BUCKETS]) * inside[:, None]

    def _strongest(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in a text of any length, and where it starts. Looks at one part at a time."""
        best, places = np.full(len(self.bias), -np.inf, np.float32), np.zeros(len(self.bias), np.int64)
        kernel = np.hstack([part for filters in self.filters for part in filters])
        for start in range(0, max(1, len(codes) - max(WIDTHS) + 1), _PART):
            own = codes[start : start + _PART + max(WIDTHS) - 1]
            embedded = np.zeros((max(len(own), max(WIDTHS)), SIZE), np.float32)
            embedded[: len(own)] = self.words[own // BUCKETS] + self.prefixes[own % BUCKETS]
            responses, column, values, found = (embedded @ kernel).T, 0, [], []
            for width in WIDTHS:
                size = len(embedded) - width + 1
                response = responses[column : column + FILTERS, :size]
                for k in range(1, width):
                    response = response + responses[column + k * FILTERS : column + (k + 1) * FILTERS, k : k + size]
                found.append(response.argmax(1))
                values.append(response[_EACH, found[-1]])
                column += width * FILTERS
            values, found = np.concatenate(values), np.concatenate(found) + start
            places = np.where(values > best, found, places)
            best = np.maximum(values, best)
        return best, places

    def logit(self, codes: np.ndarray) -> float:
        """The network's output for a text of any length."""
        return float(np.maximum(self._strongest(codes)[0] + self.bias, 0) @ self.out + self.offset)

    def score(self, text: str) -> float:
        codes, lang = encode(text)
        return float(1 / (1 + np.exp(-np.clip(self.logit(codes) + self.shifts.get(lang, 0.0), -50, 50))))

    def start_from_counts(self, texts: list[np.ndarray], toxic: np.ndarray) -> None:
        """Let the first two embedding values say how much likelier a bucket is in toxic texts; rare buckets say little."""
        for at, (table, part) in enumerate(((self.words, lambda c: c // BUCKETS), (self.prefixes, lambda c: c % BUCKETS))):
            counts = np.zeros((2, BUCKETS))
            for codes, label in zip(texts, toxic):
                counts[int(label), np.unique(part(codes))] += 1
            shares = (counts + 0.5) / (np.bincount(toxic.astype(int), minlength=2)[:, None] + 1)
            seen = counts.sum(0)
            table[:, at] = np.clip(np.log(shares[1] / shares[0]), -4, 4) * seen / (seen + 5)
        for filters in self.filters:
            filters[:, :2] = np.abs(filters[:, :2])
        self.out = np.abs(self.out)

    def train(self, texts: list[np.ndarray], toxic: np.ndarray, steps: int = _STEPS, rate: float = 0.02, seed: int = 0) -> None:
        """Gradient steps of one text each; only the words that gave a filter its strongest response are changed."""
        self.start_from_counts(texts, toxic)
        random = np.random.default_rng(seed)
        balance = np.where(toxic, 0.5 / max(toxic.mean(), 1e-6), 0.5 / max(1 - toxic.mean(), 1e-6))
        for step, i in enumerate(random.choice(len(texts), steps)):
            pooled, places = self._strongest(codes := texts[i])
            active = pooled + self.bias > 0
            hidden = np.where(active, pooled + self.bias, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ self.out + self.offset, -50, 50))) - toxic[i]) * balance[i] * rate * (1 - step / steps)
            back = np.where(active, self.out * error, 0).astype(np.float32)
            self.out -= (error * hidden).astype(np.float32)
            self.offset -= np.float32(error)
            self.bias -= back
            for number, filters in enumerate(self.filters):
                own = slice(number * FILTERS, (number + 1) * FILTERS)
                for k in range(len(filters)):
                    at = places[own] + k
                    inside = at < len(codes)
                    change = (filters[k] * back[own]).T[inside]
                    filters[k] -= self._embed(codes, at).T * back[own]
                    np.subtract.at(self.words, codes[at[inside]] // BUCKETS, change)
                    np.subtract.at(self.prefixes, codes[at[inside]] % BUCKETS, change)

    def calibrate(self, logits: np.ndarray, langs: list[str], toxic: np.ndarray) -> None:
        """Shift each language so that the line that best divides `logits` lies at the threshold.

        A language's line is drawn towards the common one, the more so the
        fewer examples of its rarer class there are."""
        at_threshold, common = np.log(THRESHOLD / (1 - THRESHOLD)), _dividing_line(logits, toxic)
        for lang in _STOPS:
            own = np.array(langs) == lang
            n = min(toxic[own].sum(), (~toxic[own]).sum())
            line = (n * _dividing_line(logits[own], toxic[own]) + _PRIOR * common) / (n + _PRIOR) if n else common
            self.shifts[lang] = float(at_threshold - line)


def _dividing_line(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap that separates the classes with the fewest errors, each class weighing the same."""
    by = np.argsort(logits)
    values, labels = logits[by], toxic[by]
    missed = np.cumsum(labels) / max(labels.sum(), 1)
    wrong = 1 - np.cumsum(~labels) / max((~labels).sum(), 1)
    best = int(np.argmin(missed + wrong))
    return float(values[best] + values[min(best + 1, len(values) - 1)]) / 2


class _Average:
    """Weighted average of trained networks. A bucket's embedding counts by the texts that hold it, a language's shift by its rarer class."""

    def __init__(self, model: ToxicityModel, texts: list[np.ndarray], toxic: np.ndarray) -> None:
        seen = [np.full((BUCKETS, 1), 1e-3), np.full((BUCKETS, 1), 1e-3)]
        for codes in texts:
            seen[0][np.unique(codes // BUCKETS)] += 1
            seen[1][np.unique(codes % BUCKETS)] += 1
        rest = [*model.filters, model.bias, model.out, model.offset, np.array([model.shifts[lang] for lang in _STOPS])]
        self.weights = [*seen, *[len(texts)] * (len(rest) - 1), min(toxic.sum(), (~toxic).sum()) + 1e-3]
        self.values = [model.words, model.prefixes, *rest]

    def add(self, other: _Average) -> None:
        totals = [a + b for a, b in zip(self.weights, other.weights)]
        self.values = [((x * a + y * b) / total).astype(x.dtype) for x, a, y, b, total in zip(self.values, self.weights, other.values, other.weights, totals)]
        self.weights = totals

    def model(self) -> ToxicityModel:
        model = ToxicityModel()
        model.words, model.prefixes, *model.filters, model.bias, model.out, offset, shifts = self.values
        model.offset, model.shifts = np.float32(offset), dict(zip(_STOPS, map(float, shifts)))
        model.learned = int(self.weights[2])
        return model


def _learn(examples: list[np.ndarray], langs: list[str], toxic: np.ndarray, steps: int) -> ToxicityModel:
    """A network trained and calibrated on these examples."""
    model = ToxicityModel()
    # Dividing lines come from networks that were not trained on the texts they judge.
    logits, fold = np.zeros(len(examples)), np.arange(len(examples)) % _FOLDS
    for held in range(min(_FOLDS, len(examples)) if len(examples) > 1 else 0):
        judge = ToxicityModel()
        judge.train([e for e, f in zip(examples, fold) if f != held], toxic[fold != held], steps // _FOLDS)
        logits[fold == held] = [judge.logit(e) for e, f in zip(examples, fold) if f == held]
    model.train(examples, toxic, steps)
    model.calibrate(logits, langs, toxic)
    return model


def _untrained() -> ToxicityModel:
    model = ToxicityModel()
    model.shifts = dict.fromkeys(_STOPS, -10.0)
    return model


def fit(docs: DataFrame, labels: DataFrame, portion_docs: int = PORTION_DOCS) -> ToxicityModel:
    """A model of labels.toxic (0 or 1) from the texts of all labelled documents.

    They are dealt out by hash in portions of about `portion_docs`. A task trains
    a network on each, all from the same start, and the networks are averaged.
    Only the average reaches the driver. Without examples of both classes the
    model stays untrained and calls nothing toxic."""
    labels = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    counts = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return _untrained()
    portions = -(-sum(counts.values()) // portion_docs)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes, langs = zip(*(encode(t.decode()) for t in batch["text"].to_pylist()))
        return pa.RecordBatch.from_arrays([batch["portion"], batch["toxic"], pa.array(langs), pa.array([c.astype(np.uint32).tobytes() for c in codes], pa.binary())], ["portion", "toxic", "lang", "codes"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (own := [b for b in batches if b.num_rows]):
            return
        rows = pa.Table.from_batches(own)
        # Whatever order the rows came in.
        order = np.argsort([crc32(np.frombuffer(c, np.uint32).astype(np.int64)) for c in rows["codes"].to_pylist()], kind="stable")
        examples = [np.frombuffer(rows["codes"][int(i)].as_py(), np.uint32).astype(np.int64) for i in order]
        toxic = rows["toxic"].to_numpy()[order] == 1
        model = _learn(examples, [rows["lang"][int(i)].as_py() for i in order], toxic, max(_STEPS // portions, len(examples) * 5 // 4))
        average = pa.array([pickle.dumps(_Average(model, examples, toxic))], pa.binary())
        yield pa.RecordBatch.from_arrays([own[0]["portion"][:1], average], ["portion", "average"])

    def add(rows: pa.Table) -> pa.Table:
        first, *others = [rows["average"][int(i)] for i in np.argsort(rows["portion"].to_numpy())]
        total = pickle.loads(first.as_py())
        for other in others:
            total.add(pickle.loads(other.as_py()))
        return pa.table({"portion": pa.array([rows["portion"][0].as_py() // _ADDED], pa.int64()), "average": pa.array([pickle.dumps(total)], pa.binary())})

    # Labels grow with the documents, so they are merged with them at every size and never sent to all tasks.
    dealt = texts(docs).join(labels.hint("merge"), "doc_id").select(F.pmod(F.xxhash64("doc_id"), F.lit(portions)).alias("portion"), "toxic", "text")
    encoded = map_batches(dealt, work, "portion long, toxic int, lang string, codes binary")
    # A task for each portion: dealt by hash, several would share a task and others stay idle.
    averages = encoded.repartitionById(portions, F.col("portion").cast("int")).mapInArrow(learn, "portion long, average binary")
    left = portions
    while left > 1:
        averages, left = averages.groupBy(F.floor(F.col("portion") / _ADDED)).applyInArrow(add, "portion long, average binary"), -(-left // _ADDED)
    found = [pickle.loads(row.as_py()) for row in averages.toArrow()["average"]]
    return found[0].model() if found and found[0].weights[-1] >= 1 else _untrained()


def _score(shared, text: str) -> tuple[float]:
    return (shared.value.score(text),)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each row as struct `row` with its score (0 to 1), which depends on the text alone; a NULL text counts as empty."""
    return map_rows(docs, partial(_score, docs.sparkSession.sparkContext.broadcast(model)), "score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, folder).select("doc_id", "text")
    model = fit(docs, read_table(spark, folder, "labels").where(remainder(3) != 1))
    scored = score_toxicity(docs, model).select("row.doc_id", "score")
    return scored.select("doc_id", (remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
