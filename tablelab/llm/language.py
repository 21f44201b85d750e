"""Tell the language of texts with a recurrent network over bytes.

A gated recurrent network reads the bytes of each word in both directions and
gives every position a probability for each language; a document's
probabilities are the means over all its positions.  The network is trained
here, by backpropagation through time in numpy, on words of labelled texts.

The network's state starts anew with each word, so equal words get equal
results: every task runs each distinct word once and keeps the results of
recent words in a table of fixed size.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.llm.words import chunks
from tablelab.sources.tables import read_table

UNKNOWN = "und"
PIECE_BYTES = 24
TRAINED_BYTES, TRAINED_SIGNS = 14, 7
HIDDEN = 16
TABLE_BITS = 20
BATCH_WORDS = 1024
GATES = ("reset", "update", "new")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class ByteNetwork:
    """Weights of a bidirectional gated recurrent network and its output layer.

    For each direction, ``inputs`` has what every byte adds to the three gates
    and ``states`` what the state before adds.  Byte 0 stands for the blank
    before and after a word.
    """

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages = languages
        scale = hidden**-0.5
        self.weights = {"output": rng.normal(0, scale, (2 * hidden, len(languages))), "bias": np.zeros(len(languages))}
        for way in ("forward", "backward"):
            self.weights[f"{way}_inputs"] = rng.normal(0, 0.3, (256, 3 * hidden))
            self.weights[f"{way}_states"] = rng.normal(0, scale, (hidden, 3 * hidden))
        self.weights = {name: value.astype(np.float32) for name, value in self.weights.items()}
        self.hidden = hidden

    def _run(self, letters: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """States after each byte of each word; ``letters`` has a row for each place, a column for each word."""
        h, size = np.zeros((letters.shape[1], self.hidden), dtype=np.float32), self.hidden
        inputs, states = self.weights[f"{way}_inputs"], self.weights[f"{way}_states"]
        result = np.empty((*letters.shape, size), dtype=np.float32)
        for place, row in enumerate(letters):
            x, s = inputs[row], h @ states
            gates = _sigmoid(x[:, : 2 * size] + s[:, : 2 * size])
            reset, update = gates[:, :size], gates[:, size:]
            new = np.tanh(x[:, 2 * size :] + reset * s[:, 2 * size :])
            if trace is not None:
                trace.append((h, reset, update, new, s[:, 2 * size :]))
            h = new + update * (h - new)
            result[place] = h
        return result

    def _flipped(self, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each word's places in reverse order; the padding behind stays."""
        places = np.arange(len(values))[:, None]
        return values[np.where(places < lengths, lengths - 1 - places, places), np.arange(values.shape[1])]

    def probabilities(self, letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of each language at each place of each word."""
        return self._forward(letters, lengths)[0]

    def _forward(self, letters, lengths, traces=(None, None)):
        ahead = self._run(letters, "forward", traces[0])
        back = self._flipped(self._run(self._flipped(letters, lengths), "backward", traces[1]), lengths)
        both = np.concatenate([ahead, back], axis=2)
        scores = both @ self.weights["output"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True), both

    def gradients(self, letters: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all places of the words, by backpropagation through time."""
        traces = ([], [])
        scores, both = self._forward(letters, lengths, traces)
        inside = np.arange(len(letters))[:, None] < lengths
        error = scores.copy()
        error[:, np.arange(labels.size), labels] -= 1
        error *= (inside / inside.sum()).astype(np.float32)[:, :, None]
        result = {"output": np.einsum("pwh,pwl->hl", both, error), "bias": error.sum(axis=(0, 1))}
        states = error @ self.weights["output"].T
        self._back("forward", letters, states[:, :, : self.hidden], traces[0], result)
        flipped = self._flipped(states[:, :, self.hidden :], lengths)
        self._back("backward", self._flipped(letters, lengths), flipped, traces[1], result)
        return result

    def _back(self, way: str, letters: np.ndarray, outside: np.ndarray, trace: list, result: dict) -> None:
        weights, size = self.weights[f"{way}_states"], self.hidden
        states, at_inputs = np.zeros_like(weights), np.empty((*letters.shape, 3 * size), dtype=weights.dtype)
        coming = np.zeros_like(outside[0])
        for place in range(len(letters) - 1, -1, -1):
            h, reset, update, new, candidate = trace[place]
            d = coming + outside[place]
            d_new = d * (1 - update) * (1 - new**2)
            d_update = d * (h - new) * update * (1 - update)
            d_reset = d_new * candidate * reset * (1 - reset)
            d_states = np.concatenate([d_reset, d_update, d_new * reset], axis=1)
            at_inputs[place] = np.concatenate([d_reset, d_update, d_new], axis=1)
            states += h.T @ d_states
            coming = d * update + d_states @ weights.T
        used, which = np.unique(letters, return_inverse=True)
        chosen = (np.arange(used.size)[:, None] == which.reshape(-1)).astype(weights.dtype)
        inputs = np.zeros_like(self.weights[f"{way}_inputs"])
        inputs[used] = chosen @ at_inputs.reshape(-1, 3 * size)
        result[f"{way}_inputs"], result[f"{way}_states"] = inputs, states


def _letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of words, each between two blanks: places by words, padded with blanks."""
    lengths = np.array([len(w) + 2 for w in words])
    width = int(lengths.max())
    rows = b"".join([b"\0" + w + b"\0" * (width - 1 - len(w)) for w in words])
    return np.frombuffer(rows, dtype=np.uint8).reshape(-1, width).T, lengths


def train(
    words: list[bytes], labels: np.ndarray, weights: np.ndarray, languages: list[str], steps: int = 400, batch: int = 256
) -> ByteNetwork:
    """Fit a network with Adam; a step draws ``batch`` words in proportion to ``weights``."""
    network, rng = ByteNetwork(languages), np.random.default_rng(2)
    moments = {name: (np.zeros_like(v), np.zeros_like(v)) for name, v in network.weights.items()}
    share = weights / weights.sum()
    for step in range(1, steps + 1):
        chosen = rng.choice(len(words), batch, p=share)
        gradients = network.gradients(*_letters([words[i] for i in chosen]), labels[chosen])
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for name, gradient in gradients.items():
            mean, square = moments[name]
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            step_size = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            network.weights[name] -= step_size.astype(np.float32)
    return network


def training_words(
    labelled: DataFrame, id_col: str, text_col: str, lang_col: str, documents: int = 200, words: int = 6000
) -> DataFrame:
    """``lang, word, count``: words of ``documents`` texts of each language, at most ``words`` different ones.

    Words of more than ``TRAINED_BYTES`` are cut into pieces of ``TRAINED_SIGNS``
    characters, as whole sentences are in languages without blanks.
    Texts and words are chosen by hash, so the sample is the same in every run.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    by_text = Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col)
    sample = rows.select(id_col, lang_col).withColumn("place", F.row_number().over(by_text)).where(F.col("place") <= documents)
    texts = rows.join(F.broadcast(sample.select(id_col).distinct()), id_col, "left_semi")
    found = texts.select(F.col(lang_col).alias("lang"), F.explode(F.split(text_col, r"\s+")).alias("word"))
    pieces = F.regexp_extract_all("word", F.lit(f"(?s).{{1,{TRAINED_SIGNS}}}"), F.lit(0))
    cut = F.when(F.octet_length("word") > TRAINED_BYTES, pieces).otherwise(F.array("word"))
    found = found.select("lang", F.explode(cut).alias("word")).where("word != ''").groupBy("lang", "word").count()
    by_word = Window.partitionBy("lang").orderBy(F.xxhash64("word"))
    return found.withColumn("place", F.row_number().over(by_word)).where(F.col("place") <= words).drop("place")


def fit_languages(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", **limits
) -> ByteNetwork | None:
    """A network for the languages in ``labelled``; None without any labelled word.

    It learns from a bounded sample (see ``training_words`` for its limits),
    which is all that reaches the driver.
    """
    rows = training_words(labelled, id_col, text_col, lang_col, **limits).orderBy("lang", "word").collect()
    if not rows:
        return None
    languages = sorted({row["lang"] for row in rows})
    labels = np.array([languages.index(row["lang"]) for row in rows])
    counts = np.array([row["count"] for row in rows], dtype=float)
    # Every language weighs the same.
    counts /= np.bincount(labels, counts)[labels]
    return train([row["word"].encode() for row in rows], labels, counts, languages)


class _Reader:
    """Runs the network over words, with the results of recent ones at hand."""

    def __init__(self, network: ByteNetwork):
        self.network = network
        self.known = np.zeros(1 << TABLE_BITS, dtype=np.uint64)
        # Sums of each language's probability over a word's places, then the number of places.
        self.sums = np.zeros((1 << TABLE_BITS, len(network.languages) + 1), dtype=np.float32)

    def document_sums(self, texts: pa.Array) -> np.ndarray:
        result = np.zeros((len(texts), self.sums.shape[1]))
        for chunk in chunks(texts):
            slots = (chunk.words >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            values = self.sums[slots]
            new = np.flatnonzero(self.known[slots] != chunk.words)
            if new.size:
                hashes, first, which = np.unique(chunk.words[new], return_index=True, return_inverse=True)
                learned = self._read([chunk.text_of(w) for w in new[first].tolist()])
                values[new] = learned[which]
                at = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
                self.known[at], self.sums[at] = hashes, learned
            filled = np.flatnonzero(np.diff(chunk.bounds))
            if filled.size:
                result[chunk.first + filled] = np.add.reduceat(values, chunk.bounds[filled], axis=0, dtype=np.float64)
        return result

    def _read(self, words: list[bytes]) -> np.ndarray:
        """Long words are read in pieces of at most ``PIECE_BYTES``, cut between characters."""
        pieces, owners = [], []
        for number, word in enumerate(words):
            start = 0
            while start < len(word):
                end = start + PIECE_BYTES
                while end < len(word) and word[end] & 0xC0 == 0x80:
                    end -= 1
                pieces.append(word[start:end])
                owners.append(number)
                start = end
        owners, order = np.array(owners), sorted(range(len(pieces)), key=lambda i: len(pieces[i]))
        result = np.zeros((len(words), self.sums.shape[1]), dtype=np.float32)
        for start in range(0, len(order), BATCH_WORDS):
            part = order[start : start + BATCH_WORDS]
            letters, lengths = _letters([pieces[i] for i in part])
            inside = (np.arange(len(letters))[:, None] < lengths)[:, :, None]
            sums = (self.network.probabilities(letters, lengths) * inside).sum(axis=0)
            np.add.at(result, owners[part], np.column_stack([sums, lengths]))
        return result


_readers: dict[int, _Reader] = {}


def _reader(number: int, network: ByteNetwork) -> _Reader:
    """The process's reader for a network, made once so that its table lasts over tasks."""
    if number not in _readers:
        _readers.clear()
        _readers[number] = _Reader(network)
    return _readers[number]


def has_letter(text_col: str = "text") -> Column:
    """Whether a text holds a letter of any script; false for null."""
    return F.coalesce(F.col(text_col).cast("string").rlike(r"\p{L}"), F.lit(False))


def identify_language(
    docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language over the whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text without a ``network``.  Columns of these names are replaced; the
    others stay as they are.
    """
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared, number = docs.sparkSession.sparkContext.broadcast(network), uuid.uuid4().int

    @F.arrow_udf("struct<lang:string,score:double>")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = _reader(number, shared.value)
        languages = np.array(shared.value.languages, dtype=object)
        for texts in batches:
            sums = reader.document_sums(texts)
            means = sums[:, :-1] / np.maximum(1, sums[:, -1:])
            best = pa.array(languages[means.argmax(axis=1)], pa.string())
            yield pa.StructArray.from_arrays([best, pa.array(np.minimum(1, means.max(axis=1)))], ["lang", "score"])

    found = docs.withColumn("lang_pred", read(F.col(text_col).cast("string")))
    letters = has_letter(text_col)
    return found.withColumns(
        {
            "score": F.when(letters, F.col("lang_pred.score")).otherwise(0.0),
            "lang_pred": F.when(letters, F.col("lang_pred.lang")).otherwise(UNKNOWN),
        }
    )


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every row of ``documents``, learned from the labels of those not held out."""
    docs = read_table(spark, data_dir, "documents")
    network = fit_languages(docs.where(~held_out()))
    found = identify_language(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
