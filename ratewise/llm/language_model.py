"""A log-bilinear language model, trained with noise-contrastive estimation, that scores texts.

The model predicts a text word by word and then its end.  Its output units are the most
frequent words, and classes of all other words by their last letters.  A unit has a vector,
and so has each place among the few words before: the weighted sum of the vectors before a
word, times the vector of each unit, gives the unit's score.  Training compares each word with
noise words, so it needs no sum over all units.  Scoring normalises over all units with one
matrix product per batch.

Inside a class, the more frequent words have vectors of their own too, before and after, and
are predicted from the same words before.  Their number grows with the square root of the
vocabulary, so that neither the model nor a class outgrows a task.  The other words of a class
share one entry, and are predicted by their share in it, so every text has a proper
probability, unknown words included.

Word counts cover the whole training corpus.  The `TABLE` most frequent words are looked up in a
table that is sent to every task.  All other words are joined with the counts.  Training also covers the whole corpus: in each round, every
task goes on from the same model over its own texts, and the results are averaged.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.words import SPACED, find_words, mix, pieces
from ratewise.store import ensure_checkpoint_dir

#: Words that every task has at hand.
TABLE = 1 << 20
FREQUENT_UNITS = 95
CLASSES = 96
#: Words with vectors inside the classes, for each root of the number of distinct words.
WORDS_PER_ROOT = 4
BEFORE = 4
DIMS = 16
NOISE = 32
#: Noise words for the tokens of one class.
INNER_NOISE = 128
#: Models that one task averages.
WIDTH = 16
BATCH = 1024
CLASS_BATCH = 1 << 15
STREAMS = 64
#: Hash and class of the token that ends every text.
END = 0x656E64

@dataclass
class Tokens:
    """Tokens of several texts: hash, class, and the text that each belongs to."""

    hashes: np.ndarray
    classes: np.ndarray
    text: np.ndarray
    place: np.ndarray


def tokens_of(column: pa.Array) -> Tokens:
    """Words of each text without case of A-Z, each text followed by an end token."""
    words = find_words(column, SPACED)
    n = len(words.first) - 1
    ends = words.first[1:] + np.arange(n)
    at = np.arange(len(words.starts)) + words.text_of()
    hashes = np.full(len(at) + n, END, dtype=np.uint64)
    hashes[at] = words.hashes(lower=True)
    tail = np.zeros(len(words.starts), dtype=np.uint64)
    for back in (1, 2, 3):
        letter = words.data[np.maximum(words.ends - back, words.starts)].astype(np.uint64)
        tail = tail * np.uint64(257) + letter
    classes = np.zeros(len(hashes), dtype=np.uint8)
    classes[at] = (mix(tail) % np.uint64(CLASSES)).astype(np.uint8)
    text = np.repeat(np.arange(n), words.counts + 1)
    begins = ends - words.counts
    return Tokens(hashes, classes, text, np.arange(len(hashes)) - begins[text])


@dataclass
class Vocabulary:
    """Counts of frequent words, in order of their hashes, and the entry of each (-1: the rest of its class).

    Entries are the words of the first units, then for each class the rest of it and its words
    with vectors.  `counts_of`, `sizes_of` and `units_of` give their tokens, distinct words and units.
    """

    hashes: np.ndarray
    counts: np.ndarray
    entries: np.ndarray
    rests: np.ndarray
    counts_of: np.ndarray
    sizes_of: np.ndarray
    units_of: np.ndarray
    total: int
    distinct: int

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1 for words that are not in the table) and entry of every token."""
        spot = np.minimum(np.searchsorted(self.hashes, tokens.hashes), len(self.hashes) - 1)
        found = self.hashes[spot] == tokens.hashes
        entry = np.where(found, self.entries[spot], -1)
        return np.where(found, self.counts[spot], -1), np.where(entry >= 0, entry, self.rests[tokens.classes])


class LogBilinear:
    """Vectors of entries before, of units and entries after, weights of the places before, and biases.

    `units_of` gives the unit of every entry and never falls; by default each entry is a unit.  The
    last vector before is that of no entry, is always zero, and stands before the first token of a text.
    """

    def __init__(self, counts: np.ndarray, units_of: np.ndarray | None = None, sizes: np.ndarray | int = 1):
        rng = np.random.default_rng(3)
        self.units_of = np.arange(len(counts)) if units_of is None else units_of
        units = int(self.units_of[-1]) + 1
        self.first = np.searchsorted(self.units_of, np.arange(units + 1))
        unit_counts = np.bincount(self.units_of, counts, units)
        self.noise = (unit_counts + 1) / (unit_counts + 1).sum()
        self.context = (rng.standard_normal((len(counts) + 1, DIMS)) * 0.1).astype(np.float32)
        self.context[-1] = 0
        self.places = np.full((BEFORE, DIMS), 0.5, dtype=np.float32)
        self.output = (rng.standard_normal((units, DIMS)) * 0.1).astype(np.float32)
        self.bias = np.log(self.noise).astype(np.float32)
        self.inner_output = np.zeros((len(counts), DIMS), dtype=np.float32)
        inside = np.maximum(counts + sizes, 1)
        self.inner_noise = inside / np.bincount(self.units_of, inside, units)[self.units_of]
        self.inner_bias = np.log(self.inner_noise).astype(np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.context, self.places, self.output, self.bias, self.inner_output, self.inner_bias]

    def spaced(self, entries: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """`entries` with BEFORE times no entry before each text, and where the tokens are now."""
        begins = place == 0
        begins[:1] = True
        at = np.arange(len(entries)) + BEFORE * np.cumsum(begins)
        out = np.full(len(entries) + BEFORE * int(begins.sum()), len(self.context) - 1)
        out[at] = entries
        return out, at

    def hidden(self, near: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Weighted sum of the vectors before the tokens that are `at` some places of `near`."""
        out = np.zeros((len(at), DIMS), dtype=np.float32)
        for back in range(1, BEFORE + 1):
            out += (self.context * self.places[back - 1]).take(near[at - back], axis=0)
        return out

    def inside(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
        """For each unit with several entries: its tokens, its entries, and the place of each token's entry among them.

        A unit with many tokens comes several times, with up to BATCH of them.
        """
        units = self.units_of[entries]
        at = np.flatnonzero(np.diff(self.first)[units] > 1)
        at = at[np.argsort(units[at].astype(np.uint8), kind="stable")]
        edges = np.searchsorted(units[at], np.arange(len(self.first)))
        for unit in np.flatnonzero(np.diff(edges)):
            span = slice(self.first[unit], self.first[unit + 1])
            for begin in range(edges[unit], edges[unit + 1], BATCH):
                tokens = at[begin : min(begin + BATCH, edges[unit + 1])]
                yield tokens, span, entries[tokens] - span.start

    def train_inner(self, entries: np.ndarray, place: np.ndarray, rng: np.random.Generator, sums: list[np.ndarray], rate: float) -> None:
        """One pass of noise-contrastive steps on the entries inside units, with the vectors before as they are."""
        near, spots = self.spaced(entries, place)
        # Noise for a unit's tokens: entries at random points of the unit's share of a line of all units.
        line, units = np.cumsum(self.inner_noise), np.arange(len(self.first) - 1)
        lifted = self.inner_bias - np.log(INNER_NOISE * self.inner_noise).astype(np.float32)
        for begin in range(0, len(entries), CLASS_BATCH):
            hidden = self.hidden(near, spots[begin : begin + CLASS_BATCH])
            noise_of = np.searchsorted(line, units + rng.random((INNER_NOISE, len(units)))).clip(self.first[:-1], self.first[1:] - 1)
            for tokens, span, own in self.inside(entries[begin : begin + CLASS_BATCH]):
                size, before, output = span.stop - span.start, hidden.take(tokens, axis=0), self.inner_output[span]
                noise = noise_of[:, self.units_of[span.start]] - span.start
                shift = lifted[span]
                real = np.einsum("ij,ij->i", before, output.take(own, axis=0)) + shift[own]
                fake = before @ output[noise].T + shift[noise]
                pull, push = _sigmoid(-real), _sigmoid(fake)
                to_output = _scatter(own, pull[:, None] * before, size) - _scatter(noise, push.T @ before, size)
                to_bias = np.bincount(own, pull, size) - np.bincount(noise, push.sum(axis=0), size)
                for value, gradient, total in ((output, to_output, sums[4][span]), (self.inner_bias[span], to_bias, sums[5][span])):
                    total += gradient**2
                    step = (rate * gradient / np.sqrt(total)).astype(np.float32)
                    value += step
                shift += step

    def train(self, entries: np.ndarray, place: np.ndarray, rng: np.random.Generator, sums: list[np.ndarray], rate: float) -> None:
        """One pass of noise-contrastive steps over tokens.

        The tokens are read as several streams side by side, so that a step sees many texts.
        """
        lift = np.log(NOISE * self.noise).astype(np.float32)
        none = len(self.context) - 1
        units_of = np.append(self.units_of, 0)
        spaced, _ = self.spaced(entries, place)
        run = -(-len(spaced) // STREAMS)
        spaced = np.concatenate([np.full(BEFORE, none), spaced, np.full(STREAMS * run - len(spaced), none)])
        steps = range(0, run, BATCH // STREAMS)
        all_noise = rng.choice(len(self.noise), (len(steps), NOISE), p=self.noise)
        for at, noise in zip(steps, all_noise):
            size = min(BATCH // STREAMS, run - at)
            near = spaced[np.arange(STREAMS)[:, None] * run + at + np.arange(size + BEFORE)]
            tokens = near[:, BEFORE:].ravel()
            is_token, target = tokens != none, units_of[tokens]
            vectors = self.context.take(near, axis=0)
            hidden = sum(vectors[:, BEFORE - back : BEFORE - back + size] * self.places[back - 1] for back in range(1, BEFORE + 1))
            hidden = hidden.reshape(-1, DIMS)
            output, fake_output = self.output.take(target, axis=0), self.output[noise]
            lifted = self.bias - lift
            pull = _sigmoid(-np.einsum("ij,ij->i", hidden, output) - lifted[target]) * is_token  # 1 - P(the word is real)
            push = _sigmoid(hidden @ fake_output.T + lifted[noise]) * is_token[:, None]  # P(the noise is real)
            to_hidden = (pull[:, None] * output - push @ fake_output).reshape(STREAMS, size, DIMS)
            units = len(self.bias)
            to_output = _scatter(target, pull[:, None] * hidden, units) - _scatter(noise, push.T @ hidden, units)
            to_bias = np.bincount(target, pull, units) - np.bincount(noise, push.sum(axis=0), units)
            to_vectors, to_places = np.zeros_like(vectors), np.empty_like(self.places)
            for back in range(1, BEFORE + 1):
                span = slice(BEFORE - back, BEFORE - back + size)
                to_places[back - 1] = np.einsum("ijk,ijk->k", to_hidden, vectors[:, span])
                to_vectors[:, span] += to_hidden * self.places[back - 1]
            # Only the vectors that were read change, so a step costs the same for any vocabulary.
            read, slot = np.unique(near.ravel(), return_inverse=True)
            to_context = _scatter(slot, to_vectors.reshape(-1, DIMS), len(read))
            squares = sums[0][read] + to_context**2
            sums[0][read] = squares
            self.context[read] += (rate * to_context / np.sqrt(squares)).astype(np.float32)
            self.context[none] = 0
            for value, gradient, total in zip(self.parameters()[1:4], (to_places, to_output, to_bias), sums[1:4]):
                total += gradient**2
                value += (rate * gradient / np.sqrt(total)).astype(np.float32)
        self.train_inner(entries, place, rng, sums, rate)

    def log_probabilities(self, entries: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Natural logarithm of P(entry | words before), normalised over all units and inside each."""
        near, spots = self.spaced(entries, place)
        hidden = self.hidden(near, spots)
        out, target = np.empty(len(entries), dtype=np.float64), self.units_of[entries]
        for at in range(0, len(entries), BATCH):
            span = slice(at, at + BATCH)
            out[span] = _log_shares(hidden[span], self.output, self.bias, target[span])
        for at in range(0, len(entries), CLASS_BATCH):
            for tokens, span, own in self.inside(entries[at : at + CLASS_BATCH]):
                out[at + tokens] += _log_shares(hidden[at + tokens], self.inner_output[span], self.inner_bias[span], own)
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.tanh(0.5 * x)
    x *= 0.5
    x += 0.5
    return x


def _log_shares(hidden: np.ndarray, output: np.ndarray, bias: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Log-probability of each row's own output among all outputs."""
    scores = hidden @ output.T
    scores += bias
    # Exponentials of moderate scores need no shift; a product of vectors is at most that of their lengths.
    longest = [np.einsum("ij,ij->i", x, x).max(initial=0) ** 0.5 for x in (hidden, output)]
    if longest[0] * longest[1] + np.abs(bias).max() > 60:
        scores -= scores.max(axis=1, keepdims=True)
    chosen = scores[np.arange(len(own)), own]
    return chosen - np.log(np.exp(scores, out=scores).sum(axis=1))


def _scatter(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the values of each row number."""
    slots = (rows[:, None] * DIMS + np.arange(DIMS)).ravel()
    return np.bincount(slots, values.ravel(), size * DIMS).reshape(size, DIMS)


@dataclass
class LanguageModel:
    """A fitted model, with the word counts that tasks need at hand and all others in a table."""

    vocabulary: Vocabulary
    network: LogBilinear
    counts: DataFrame


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts, merged as long as they stay small."""

    def merged(parts: list[np.ndarray]) -> np.ndarray:
        rows = np.concatenate(parts)
        hashes, first, slot = np.unique(rows["hash"], return_index=True, return_inverse=True)
        out = rows[first]
        out["n"] = np.bincount(slot, rows["n"], len(hashes)).astype(np.int64)
        return out

    def batch_of(rows: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(np.ascontiguousarray(rows[c])) for c in ("hash", "class", "n")]
        return pa.RecordBatch.from_arrays(columns, ["hash", "class", "n"])

    held, size = [], 0
    for batch in batches:
        for piece in pieces(batch, "text"):
            tokens = tokens_of(piece.column("text"))
            hashes, first, n = np.unique(tokens.hashes, return_index=True, return_counts=True)
            rows = np.empty(len(hashes), dtype=[("hash", "i8"), ("class", "i4"), ("n", "i8")])
            rows["hash"], rows["class"], rows["n"] = hashes.view(np.int64), tokens.classes[first], n
            held.append(rows)
            size += len(rows)
            if size > 2_000_000:
                held = [merged(held)]
                size = len(held[0])
                if size > 1_000_000:
                    yield batch_of(held.pop())
                    size = 0
    if held:
        yield batch_of(merged(held))


def _train(shared, rate: float):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, network = pickle.loads(shared.value)
        sums, rng, seen = [np.ones(x.shape) for x in network.parameters()], np.random.default_rng(1), 0
        for batch in batches:
            for piece in pieces(batch, "text"):
                tokens = tokens_of(piece.column("text"))
                entries = vocabulary.look_up(tokens)[1]
                network.train(entries, tokens.place, rng, sums, rate)
                seen += len(entries)
        if seen:
            yield _weighted(seen, np.concatenate([x.ravel() for x in network.parameters()]))

    return train


def _weighted(seen: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([values.astype(np.float32).tobytes()], pa.binary())], ["seen", "parameters"])


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean of models, each weighted by the tokens that it has seen."""
    total, sums = 0, np.zeros(0)
    for batch in batches:
        for seen, values in zip(batch.column("seen").to_pylist(), batch.column("parameters")):
            part = np.frombuffer(values.as_buffer(), np.float32).astype(np.float64) * seen
            total, sums = total + seen, part if not total else sums + part
    if total:
        yield _weighted(total, sums / total)


def fit_language_model(docs: DataFrame, text: str = "text", rates: tuple[float, ...] = (0.1,)) -> LanguageModel:
    """Count the words of all `docs` and train the network on all of them.

    `rates` holds the learning rate of each round over the corpus.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(docs[text].alias("text"))
    counts = texts.mapInArrow(_count, "hash bigint, class int, n bigint").groupBy("hash").agg(F.min("class").alias("class"), F.sum("n").alias("n"))
    counts = counts.checkpoint()
    by_class = {r["class"]: r for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("size")).collect()}
    total, distinct = sum(r.n for r in by_class.values()), sum(r["size"] for r in by_class.values())
    top = {r.hash: i for i, r in enumerate(counts.orderBy(F.desc("n"), "hash").limit(FREQUENT_UNITS).collect())}
    # Words are ranked by bands of their counts, 16 for each doubling; at most TABLE words pass, and the first units.
    band = F.floor(16 * F.log2("n"))
    sizes, least, room = {r.band: r["count"] for r in counts.groupBy(band.alias("band")).count().collect()}, None, TABLE
    for least_band in sorted(sizes, reverse=True):
        room -= sizes[least_band]
        if room < 0:
            break
        least = least_band
    frequent = counts.where((band >= F.lit(least)) | F.col("hash").isin(list(top))).toArrow()
    hashes = frequent.column("hash").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    n, classes = frequent.column("n").to_numpy()[order], frequent.column("class").to_numpy()[order]
    hashes = hashes[order]
    entries = np.array([top.get(h, -1) for h in hashes.view(np.int64).tolist()], dtype=np.int64)
    # The most frequent words after those get entries inside their classes, each class after its rest.
    chosen = np.flatnonzero(entries < 0)
    chosen = chosen[np.argsort(-n[chosen], kind="stable")][: int(WORDS_PER_ROOT * distinct**0.5)]
    chosen = chosen[np.argsort(classes[chosen], kind="stable")]
    entries[chosen] = FREQUENT_UNITS + np.arange(len(chosen)) + classes[chosen] + 1
    rests = FREQUENT_UNITS + np.arange(CLASSES) + np.searchsorted(classes[chosen], np.arange(CLASSES))
    size = FREQUENT_UNITS + CLASSES + len(chosen)
    counts_of, sizes_of, units_of = (np.zeros(size, dtype=np.int64) for _ in range(3))
    units_of[:FREQUENT_UNITS], units_of[rests] = np.arange(FREQUENT_UNITS), FREQUENT_UNITS + np.arange(CLASSES)
    units_of[entries[chosen]] = FREQUENT_UNITS + classes[chosen]
    for c, r in by_class.items():
        counts_of[rests[c]], sizes_of[rests[c]] = r.n, r["size"]
    own = entries >= 0
    counts_of[entries[own]], sizes_of[entries[own]] = n[own], 1
    np.subtract.at(counts_of, rests[classes[own]], n[own])
    np.subtract.at(sizes_of, rests[classes[own]], 1)
    if not len(hashes):  # an empty corpus knows no word
        hashes, n, entries = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.full(1, -1)
    vocabulary = Vocabulary(hashes, n, entries, rests, counts_of, sizes_of, units_of, total, distinct)
    network = LogBilinear(counts_of, units_of, sizes_of)
    for rate in rates:
        shared = spark.sparkContext.broadcast(pickle.dumps((vocabulary, network)))
        trained = texts.mapInArrow(_train(shared, rate), "seen bigint, parameters binary")
        models = trained.rdd.getNumPartitions() if total else 1
        while True:  # the last round leaves one model
            models = -(-models // WIDTH)
            trained = trained.repartition(models).mapInArrow(_average, trained.schema)
            if models == 1:
                break
        for row in trained.collect():
            values, at = np.frombuffer(row.parameters, np.float32), 0
            for parameter in network.parameters():
                parameter[...] = values[at : at + parameter.size].reshape(parameter.shape)
                at += parameter.size
    return LanguageModel(vocabulary, network, counts)


def _score(shared):
    """Function from texts to their token scores, as far as the table of frequent words goes.

    Each text gives a row with its sums, and one row for every word that is not in the table.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, network = pickle.loads(shared.value)
        rests, shared_entry = vocabulary.rests, np.zeros(len(vocabulary.counts_of), dtype=bool)
        inside = np.zeros(len(shared_entry))
        inside[rests] = np.log10(vocabulary.counts_of[rests] + vocabulary.sizes_of[rests] + 1)
        shared_entry[rests] = True
        names = ["doc", "held_out", "id", "hash", "n_tokens", "n_known", "counts", "score"]
        for batch in batches:
            for piece in pieces(batch, "text"):
                tokens, size = tokens_of(piece.column("text")), piece.num_rows
                counts, entries = vocabulary.look_up(tokens)
                gained = network.log_probabilities(entries, tokens.place) / np.log(10) - inside[entries]
                logs = np.log10(np.maximum(counts, 0) + 1)
                gained += np.where(shared_entry[entries], logs, 0)
                sums = [np.bincount(tokens.text, w, size) for w in (np.ones(len(entries)), counts > 0, logs, gained)]
                ids = piece.column("id")
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc"), piece.column("held_out"), ids, ids, *[pa.array(x) for x in sums]], names
                )
                rare = np.flatnonzero(counts < 0)
                of = pa.array(tokens.text[rare])
                nothing = pa.array(np.zeros(len(rare)))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc").take(of), piece.column("held_out").take(of), ids.take(of)]
                    + [pa.array(tokens.hashes[rare].view(np.int64)), *[nothing] * 4],
                    names,
                )

    return score


def score_texts(docs: DataFrame, model: LanguageModel, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log-probabilities of every text, under the model and under plain word counts.

    Returns `doc`, `held_out` (as given), `n_tokens` (words and the end), `n_known` (tokens that
    the training corpus has), `base` (sum of log10((c + 1) / (N + V + 1)) with the token's count
    c, all N tokens and V distinct ones) and `score` (log10 of the model's probability).  Null
    and empty texts have just the end.  Equal rows give one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps((model.vocabulary, model.network)))
    doc_type = dict(docs.dtypes)[key]
    rows = docs.select(
        docs[key].alias("doc"), held_out.alias("held_out"), F.xxhash64(docs[key], docs[text]).alias("id"), docs[text].alias("text")
    ).mapInArrow(
        _score(shared),
        f"doc {doc_type}, held_out boolean, id bigint, hash bigint, n_tokens double, n_known double, counts double, score double",
    )
    rare = model.counts.select("hash", F.col("n").alias("rare"))
    # A row with the sums of a text has tokens and takes nothing from the counts.
    found = F.when(F.col("n_tokens") == 0, F.col("rare"))
    more = F.coalesce(F.log10(found + 1), F.lit(0.0))
    copies = F.count_if(F.col("n_tokens") > 0)
    sums = rows.join(rare, "hash", "left").groupBy("doc", "held_out", "id").agg(
        (F.sum("n_tokens") / copies).cast("bigint").alias("n_tokens"),
        (F.sum(F.col("n_known") + F.when(found > 0, 1).otherwise(0)) / copies).cast("bigint").alias("n_known"),
        (F.sum(F.col("counts") + more) / copies).alias("counts"),
        (F.sum(F.col("score") + more) / copies).alias("score"),
    )
    size = float(np.log10(model.vocabulary.total + model.vocabulary.distinct + 1))
    return sums.select("doc", "held_out", "n_tokens", "n_known", (F.col("counts") - F.col("n_tokens") * size).alias("base"), "score")
