"""Score whole documents with a gated recurrent language model.

The network predicts each word from everything before it in the document. Its
output is factored: first a class of words, then the word within the class. The
most frequent words have a place of their own; the others share one, and are
told apart by their counts over the whole training corpus. Training backpropagates
through windows of fixed length and carries the state from one to the next. It
covers all training documents: in each round every batch of documents trains a
copy of the network on its next share, and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ksiega.llm.corpus import read_documents, words_of
from ksiega.llm.exchange import SLICE_ROW, corpus_counts, in_batches, joined_answers
from ksiega.llm.langid import held_out
from ksiega.session import ensure_checkpoint_dir

FOLDS = 7
HIDDEN = 32
CLASSES = 32
# Frequent words with a place of their own; with the rare words' and the end's places they fill the classes.
VOCABULARY = CLASSES * CLASSES - 2
EPOCHS = 2
# Rounds an epoch: copies are averaged before they drift far apart.
SHARES = 4
# Numbers of a network that are averaged in one place.
PIECE = 16_384
WINDOW = 20
# Documents are learned side by side in lanes. Many lanes are several times as fast, but each step then covers
# more words, so a batch has more than the least number only where every lane keeps this many words.
LEAST_LANES, LANES, WORDS_PER_LANE = 32, 256, 5_000
RATE = 0.01
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")
# No word is empty, so this key stands for the end of a document.
END_KEY = np.uint64(xxhash.xxh3_64_intdigest(b""))


class Gru:
    """A gated recurrent network with a class-factored softmax; all arrays are float32."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        size = CLASSES * CLASSES
        shapes = {"inputs": (size, 3 * HIDDEN), "gates": (HIDDEN, 2 * HIDDEN), "candidate": (HIDDEN, HIDDEN),
                  "to_class": (HIDDEN, CLASSES), "class_bias": (CLASSES,),
                  "to_word": (CLASSES, HIDDEN, CLASSES), "word_bias": (CLASSES, CLASSES)}
        self.w = {k: (draw.standard_normal(s) * (0 if "bias" in k else 0.1)).astype(np.float32)
                  for k, s in shapes.items()}
        self.means = {k: np.zeros_like(v) for k, v in self.w.items()}
        self.squares = {k: np.zeros_like(v) for k, v in self.w.items()}
        self.steps = 0

    def pack(self) -> np.ndarray:
        """Weights and the running moments of their gradients in one array."""
        return np.concatenate([v.ravel() for part in (self.w, self.means, self.squares) for v in part.values()])

    def unpack(self, values: np.ndarray) -> None:
        """Take over what ``pack`` returned, or an average of it."""
        at = 0
        for part in (self.w, self.means, self.squares):
            for k, v in part.items():
                part[k] = values[at:at + v.size].reshape(v.shape).astype(np.float32)
                at += v.size

    def step(self, tokens: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """One word further for all lanes: new state, gates (update, reset) and candidate."""
        x = self.w["inputs"][tokens]
        gates = 0.5 + 0.5 * np.tanh(0.5 * (x[:, :2 * HIDDEN] + state @ self.w["gates"]))
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN:] + (reset * state) @ self.w["candidate"])
        return new + keep * (state - new), keep, reset, new

    def log_probabilities(self, states: np.ndarray, tokens: np.ndarray,
                          gradients: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each next word; with ``gradients`` also the loss's slope by state."""
        n = np.arange(len(tokens))
        group, member = tokens // CLASSES, tokens % CLASSES
        scores = states @ self.w["to_class"] + self.w["class_bias"]
        scores -= scores.max(axis=1, keepdims=True)
        shares = np.exp(scores)
        total = shares.sum(axis=1)
        result = scores[n, group] - np.log(total)
        slope = None
        if gradients is not None:
            shares /= total[:, None]
            shares[n, group] -= 1
            gradients["to_class"] += states.T @ shares
            gradients["class_bias"] += shares.sum(axis=0)
            slope = shares @ self.w["to_class"].T
        order = np.argsort(group, kind="stable")
        bounds = np.searchsorted(group[order], np.arange(CLASSES + 1))
        for c in np.flatnonzero(np.diff(bounds)):
            rows = order[bounds[c]:bounds[c + 1]]
            inside, k = states[rows], np.arange(len(rows))
            scores = inside @ self.w["to_word"][c] + self.w["word_bias"][c]
            scores -= scores.max(axis=1, keepdims=True)
            shares = np.exp(scores)
            total = shares.sum(axis=1)
            result[rows] += scores[k, member[rows]] - np.log(total)
            if gradients is not None:
                shares /= total[:, None]
                shares[k, member[rows]] -= 1
                gradients["to_word"][c] += inside.T @ shares
                gradients["word_bias"][c] += shares.sum(axis=0)
                slope[rows] += shares @ self.w["to_word"][c].T
        return result, slope

    def train(self, lanes: np.ndarray, end: int) -> None:
        """One pass over parallel lanes of tokens, each after the token before it, by truncated backpropagation.

        Documents in them each finish with ``end``.
        """
        given, target = lanes[:, :-1].T, lanes[:, 1:].T
        length = len(target)
        rate = RATE * max(1, len(lanes) / LEAST_LANES) ** (1 / 3)  # fewer steps, each surer, may be longer
        state = np.zeros((len(lanes), HIDDEN), np.float32)
        for low in range(0, length, WINDOW):
            x, y = given[low:low + WINDOW], target[low:low + WINDOW]
            gradients = {k: np.zeros_like(v) for k, v in self.w.items()}
            state = self._learn_window(x, y, state, end, gradients)
            self.steps += 1
            for k, g in gradients.items():
                g /= y.size
                mean, square = self.means[k], self.squares[k]
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                self.w[k] -= rate * (mean / (1 - 0.9 ** self.steps)) / (
                    np.sqrt(square / (1 - 0.999 ** self.steps)) + 1e-8)

    def _learn_window(self, x: np.ndarray, y: np.ndarray, state: np.ndarray, end: int,
                      gradients: dict) -> np.ndarray:
        """Add one window's gradients; returns the state carried into the next."""
        past, states = [], []
        for tokens in x:
            begins = state * (tokens != end)[:, None]  # a new document starts from nothing
            state, keep, reset, new = self.step(tokens, begins)
            past.append((tokens, begins, keep, reset, new))
            states.append(state)
        _, slope = self.log_probabilities(np.concatenate(states), y.ravel(), gradients)
        slope = slope.reshape(len(x), -1, HIDDEN)
        back, by_inputs = np.zeros_like(state), np.empty((*x.shape, 3 * HIDDEN), np.float32)
        for t in range(len(x) - 1, -1, -1):
            tokens, begins, keep, reset, new = past[t]
            back = back + slope[t]
            by_new = back * (1 - keep) * (1 - new * new)
            by_mixed = by_new @ self.w["candidate"].T
            by_gates = by_inputs[t, :, :2 * HIDDEN]
            by_gates[:, :HIDDEN] = back * (begins - new) * keep * (1 - keep)
            by_gates[:, HIDDEN:] = by_mixed * begins * reset * (1 - reset)
            by_inputs[t, :, 2 * HIDDEN:] = by_new
            gradients["candidate"] += (reset * begins).T @ by_new
            gradients["gates"] += begins.T @ by_gates
            back = (back * keep + by_mixed * reset + by_gates @ self.w["gates"].T) * (tokens != end)[:, None]
        order = np.argsort(x.ravel(), kind="stable")
        words, firsts = np.unique(x.ravel()[order], return_index=True)
        gradients["inputs"][words] += np.add.reduceat(by_inputs.reshape(-1, 3 * HIDDEN)[order], firsts)
        return state

    def score(self, tokens: np.ndarray, lengths: np.ndarray, end: int) -> np.ndarray:
        """Natural log likelihood of whole documents, given one after the other in ``tokens``.

        All documents advance together, longest first, so finished ones drop
        off the end. States are carried from window to window.
        """
        order = np.argsort(-lengths, kind="stable")
        begins = (np.cumsum(lengths) - lengths)[order]
        ordered = lengths[order]
        totals = np.zeros(len(lengths))
        state = np.zeros((len(lengths), HIDDEN), np.float32)
        before = np.full(len(lengths), end)
        for low in range(0, int(ordered[0]) if len(ordered) else 0, WINDOW):
            states, targets, lanes = [], [], []
            for t in range(low, min(low + WINDOW, int(ordered[0]))):
                live = int(np.searchsorted(-ordered, -t, side="left"))
                state = self.step(before[:live], state[:live])[0]
                before = tokens[begins[:live] + t]
                states.append(state)
                targets.append(before)
                lanes.append(np.arange(live))
            found, _ = self.log_probabilities(np.concatenate(states), np.concatenate(targets))
            totals[:len(states[0])] += np.bincount(np.concatenate(lanes), found, len(states[0]))
        result = np.empty(len(lengths))
        result[order] = totals
        return result


@dataclass
class CorpusModel:
    """The network with the corpus counts that complete it."""

    network: Gru
    keys: np.ndarray  # of frequent words, sorted
    places: np.ndarray
    total: int
    distinct: int
    rare_total: int
    rare_distinct: int

    RARE = 0
    END = 1

    def places_of(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place in the network's vocabulary."""
        if not len(self.keys):
            return np.where(keys == END_KEY, self.END, self.RARE)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(keys == END_KEY, self.END, np.where(self.keys[at] == keys, self.places[at], self.RARE))


def token_keys(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of whole texts: sorted distinct keys, each token's place among them, tokens per text."""
    numbers: dict[bytes, int] = {b"": 0}
    tokens, lengths = [], np.empty(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = words_of(text, lower=True)
        lengths[i] = len(words) + 1
        tokens.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words)))
        tokens.append(np.zeros(1, np.int32))
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
    distinct, places = np.unique(keys, return_inverse=True)
    return distinct, places[np.concatenate(tokens)] if tokens else np.empty(0, np.int64), lengths


def _count_training(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Counts of a batch's words in its training documents; words of others count zero."""
    keys, tokens, lengths = token_keys(frame["text"])
    learned = np.repeat(~frame["held_out"].to_numpy(bool), lengths)
    return keys, np.bincount(tokens[learned], minlength=len(keys))


def in_lanes(stream: np.ndarray, end: int) -> list[np.ndarray]:
    """Lay documents out in lanes and cut all lanes into shares; each share begins with the token before it."""
    lanes = min(LANES, max(LEAST_LANES, len(stream) // WORDS_PER_LANE))
    lanes = max(1, min(lanes, len(stream) // (2 * WINDOW)))
    length = -(-len(stream) // lanes)
    # The last lane is filled up from the beginning, so no word is left out.
    laid = np.insert(np.resize(stream, lanes * length).reshape(lanes, length), 0, end, axis=1)
    bounds = np.minimum(np.linspace(0, -(-length // WINDOW), SHARES + 1).astype(int) * WINDOW, length)
    return [laid[:, a:b + 1] for a, b in zip(bounds, bounds[1:])]


def _average(frame: pd.DataFrame) -> pd.DataFrame:
    """Mean of one piece of all copies, each weighted by the words it learned from."""
    total = sum(np.frombuffer(v, np.float64) for v in frame["weighted"])
    return pd.DataFrame({"piece": frame["piece"].iloc[:1], "steps": frame["steps"].max(),
                         "mean": [(total / frame["n"].sum()).astype(np.float32).tobytes()]})


def _train(batches: DataFrame, n: int, model: CorpusModel) -> None:
    """Fit the model's network to all training documents, ``EPOCHS`` times."""
    context = batches.sparkSession.sparkContext
    places = context.broadcast(model)

    def encode(frame: pd.DataFrame) -> pd.DataFrame:
        keys, tokens, _ = token_keys(frame.sort_values(["order", "doc_id"])["text"])
        shares = in_lanes(places.value.places_of(keys)[tokens].astype(np.uint16), CorpusModel.END)
        return pd.DataFrame([(i, len(share), share.tobytes()) for i, share in enumerate(shares) if share.shape[1] > 1],
                            columns=["share", "lanes", "tokens"])

    streams = (batches.where("not held_out").withColumn("order", F.xxhash64("doc_id")).repartition(n, "batch")
               .groupBy("batch").applyInPandas(encode, "share int, lanes int, tokens binary").checkpoint())
    for turn in range(EPOCHS * SHARES):
        spread = context.broadcast(model.network)

        def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            start = spread.value
            total, n_tokens, steps = 0, 0, start.steps
            for frame in frames:
                for n_lanes, data in zip(frame["lanes"], frame["tokens"]):
                    copy, lanes = Gru(), np.frombuffer(data, np.uint16).astype(np.int64).reshape(n_lanes, -1)
                    copy.unpack(start.pack())
                    copy.steps = start.steps
                    copy.train(lanes, CorpusModel.END)
                    n_new = lanes.size - n_lanes
                    total = total + copy.pack().astype(np.float64) * n_new
                    n_tokens, steps = n_tokens + n_new, max(steps, copy.steps)
            if n_tokens:
                pieces = [total[i:i + PIECE].tobytes() for i in range(0, len(total), PIECE)]
                yield pd.DataFrame({"piece": range(len(pieces)), "n": n_tokens, "steps": steps, "weighted": pieces})

        # A task adds up the copies of all its batches, so no more than one for each core is sent on.
        pieces = (streams.where(F.col("share") == turn % SHARES).select("lanes", "tokens")
                  .coalesce(context.defaultParallelism)
                  .mapInPandas(learn, "piece int, n long, steps long, weighted binary")
                  .groupBy("piece").applyInPandas(_average, "piece int, steps long, mean binary").collect())
        if pieces:
            model.network.unpack(np.frombuffer(b"".join(p["mean"] for p in sorted(pieces)), np.float32))
            model.network.steps = pieces[0]["steps"]
        spread.unpersist()


def _fit(batches: DataFrame, n: int, counts: DataFrame) -> CorpusModel:
    """Train the network, with a vocabulary and counts from all training rows."""
    slices = counts.where(F.col("batch") == SLICE_ROW)
    distinct, total = slices.agg(F.sum("distinct_keys"), F.sum("total")).first()
    top = (slices.select(F.explode("top").alias("t")).select("t.*").where(F.col("key") != int(END_KEY.view(np.int64)))
           .orderBy(F.desc("n"), "key").limit(VOCABULARY).toPandas())
    keys = top["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    ends = batches.where("not held_out").count()
    model = CorpusModel(Gru(), keys[order], order + 2, total or 0, distinct or 0,
                        int((total or 0) - ends - top["n"].sum()), int((distinct or 0) - (ends > 0) - len(top)))
    if ends:
        _train(batches, n, model)
    return model


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every whole document.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score. Tokens are the lower-cased words and one end. Documents of one fold
    in seven are held out: nothing is learned from them. ``base_score`` comes
    from smoothed word counts, ``score`` from the network. Both learn from all
    training documents. NULL texts are empty and score their end;
    repeated rows are scored and counted each; an empty table gives no rows;
    only doc_id and text are read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", "text", F.coalesce(held_out(F.col("doc_id"), FOLDS), F.lit(False)).alias("held_out"))
    batches, n = in_batches(marked, "doc_id", "text", "held_out")
    counts = corpus_counts(batches, n, _count_training, VOCABULARY + 1).checkpoint()
    spread = docs.sparkSession.sparkContext.broadcast(_fit(batches, n, counts))

    def score(frame: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        model = spread.value
        keys, tokens, lengths = token_keys(frame["text"])
        known = joined_answers(answers, "totals", np.int64)
        places = model.places_of(keys)
        ends = np.cumsum(lengths) - lengths
        base = np.log10((known + 1) / (model.total + (model.distinct + 1)))
        among_rare = np.where(places == model.RARE, np.log10((known + 1) / (model.rare_total + model.rare_distinct + 1)), 0)
        likelihood = model.network.score(places[tokens], lengths, model.END) / np.log(10)
        return pd.DataFrame({
            "doc_id": frame["doc_id"], "held_out": frame["held_out"], "n_tokens": lengths,
            "n_known": np.add.reduceat((known > 0)[tokens].astype(np.int64), ends), "train_tokens": model.total,
            "base_score": np.add.reduceat(base[tokens], ends),
            "score": likelihood + np.add.reduceat(among_rare[tokens], ends)})

    return (batches.groupBy("batch").cogroup(counts.where("batch >= 0").groupBy("batch"))
            .applyInPandas(score, SCORES))


def run_score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return score_documents(read_documents(spark, tables_dir))
