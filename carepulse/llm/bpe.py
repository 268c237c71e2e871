"""Byte-pair encoding and decoding with a word-end vocabulary, in batched numpy merge rounds.

The symbols of all new words of a batch lie in one flat array. A round finds each word's
lowest-ranked pair by binary search over the sorted pair keys and merges it everywhere in the word.
Words that have no pair left drop out. White-space-delimited pieces are encoded once per task and
then looked up, so common words cost one dictionary access.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain
from operator import itemgetter

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from carepulse.llm.common import read, texts

VOCABULARY = "word_bpe_49k.json"
END = "</w>"
#: Pieces remembered by a worker before it starts afresh.
MAX_PIECES = 800_000
#: Documents are encoded in runs of about this many characters, which bounds a task's memory.
RUN_CHARS = 4_000_000
_PAIR = np.int64(1 << 32)
_NEVER = np.int64(1 << 62)


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Tokenizer:
    """A vocabulary file's rules; small enough to be sent to every task."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        ids = rules["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.names = {i: name for name, i in [*ids.items(), *self.special.items()]}
        merges = [m if isinstance(m, list) else m.split(" ") for m in rules["model"]["merges"]]
        keys = np.array([ids[a] * int(_PAIR) + ids[b] for a, b in merges], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        letters = _byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int64)
        self.last = np.array([ids[c + END] for c in letters], np.int64)
        split = next(p["pattern"]["Regex"] for p in rules["pre_tokenizer"]["pretokenizers"]
                     if p["type"] == "Split")
        self.words = regex.compile(split)
        self.encoders: dict[str, Encoder] = {}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word, merged together in rounds."""
        data = [w.encode("utf-8") for w in words]
        lengths = np.array([len(d) for d in data], np.int64)
        owner = np.repeat(np.arange(len(words)), lengths)
        raw = np.frombuffer(b"".join(data), np.uint8)
        symbols = self.inner[raw]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[raw[ends]]
        done_symbols, done_owners = [], []
        while len(symbols):
            keys = symbols[:-1] * _PAIR + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = (self.keys[at] == keys) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(known, self.ranks[at], _NEVER), _NEVER)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            busy = np.repeat(lowest < _NEVER, sizes)
            chosen = busy & (rank == np.repeat(lowest, sizes))
            # In a run of overlapping pairs, as in "aaa", every other one is merged.
            places = np.flatnonzero(chosen)
            if len(places):
                first = np.append(True, np.diff(places) > 1)
                offset = places - places[np.flatnonzero(first)][np.cumsum(first) - 1]
                places = places[offset % 2 == 0]
                symbols[places] = self.merged[rank[places]]
            if not busy.all():
                done_symbols.append(symbols[~busy])
                done_owners.append(owner[~busy])
            keep = busy.copy()
            keep[places + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        owners = np.concatenate(done_owners) if done_owners else np.zeros(0, np.int64)
        ids = np.concatenate(done_symbols) if done_symbols else np.zeros(0, np.int64)
        flat = ids[np.argsort(owners, kind="stable")].tolist()
        ends = np.cumsum(np.bincount(owners, minlength=len(words))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def split_piece(self, piece: str) -> list[str]:
        """Words and special tokens of a piece without white space."""
        if piece.isascii() and piece.isalpha():
            return [piece.lower()]
        found = []
        for part in self.marks.split(piece) if "<|" in piece else (piece,):
            if part in self.special:
                found.append(part)
            else:
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += self.words.findall(plain)
        return found

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Token ids of each piece."""
        split = [self.split_piece(p) for p in pieces]
        words = list({w for found in split for w in found if w not in self.special})
        ids = dict(zip(words, self.encode_words(words)))
        ids |= {name: [i] for name, i in self.special.items()}
        return [[i for w in found for i in ids[w]] for found in split]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids: their names joined by spaces, special tokens included."""
        return " ".join([self.names[i] for i in ids])


#: Control characters that Python takes for white space and the vocabulary's rules do not.
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def pieces_of(text: str) -> list[str]:
    """``text`` cut at white space."""
    if _SEPARATORS.search(text):
        return [p for p in regex.split(r"[^\S\x1c-\x1f]+", text) if p]
    return text.split()


class Encoder:
    """Encodes texts piece by piece and remembers ``form(ids)`` of the pieces that it has seen."""

    def __init__(self, tokenizer: Tokenizer, form: Callable[[list[int]], object] = list) -> None:
        self.tokenizer = tokenizer
        self.form = form
        self.known: dict[str, object] = {}

    def encode(self, batch: list[str]) -> Iterator[list]:
        """For each text, the forms of its pieces in order."""
        split = [pieces_of(t) for t in batch]
        if len(self.known) > MAX_PIECES:
            self.known = {}
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, map(self.form, self.tokenizer.encode_pieces(new))))
        for pieces in split:
            yield list(map(self.known.__getitem__, pieces))


def _encoder(rules: Broadcast, form: str) -> Encoder:
    """The encoder of this worker process; what it has learnt serves the process's later tasks."""
    tokenizer = rules.value
    if form not in tokenizer.encoders:
        names = tokenizer.names
        forms = {"ids": list, "texts": lambda ids: (
            len(ids), " ".join(map(str, ids)), " ".join(map(names.__getitem__, ids)))}
        tokenizer.encoders[form] = Encoder(tokenizer, forms[form])
    return tokenizer.encoders[form]


def runs(lengths: pd.Series, limit: int) -> Iterator[slice]:
    """Slices of neighbouring rows of at most ``limit`` characters together, one row at least."""
    start, total = 0, 0
    for i, length in enumerate(lengths):
        if i > start and total + length > limit:
            yield slice(start, i)
            start, total = i, 0
        total += length
    if len(lengths) > start:
        yield slice(start, len(lengths))


def tokenize(documents: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, token ids and decoded text of every document; null texts count as empty.

    ``vocabulary`` is the path of a vocabulary file that the driver can read.
    """
    rules = documents.sparkSession.sparkContext.broadcast(Tokenizer(vocabulary))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(rules, "ids")
        for rows in batches:
            for run in runs(rows["text"].str.len(), RUN_CHARS):
                part = rows.iloc[run]
                ids = [np.fromiter(chain.from_iterable(found), np.int32)
                       for found in encoder.encode(part["text"].tolist())]
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": ids,
                                    "decoded": [rules.value.decode(x.tolist()) for x in ids]})

    return texts(documents).mapInPandas(encode, "doc_id long, ids array<int>, decoded string")


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_tokens and digests of the token ids and of the decoded text of every document."""
    rules = documents.sparkSession.sparkContext.broadcast(Tokenizer(vocabulary))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(rules, "texts")
        for rows in batches:
            for run in runs(rows["text"].str.len(), RUN_CHARS):
                part, out = rows.iloc[run], []
                for found in encoder.encode(part["text"].tolist()):
                    used = list(filter(itemgetter(0), found))
                    counts, *both = zip(*used) if used else ((), (), ())
                    out.append((sum(counts), *(hashlib.sha256(" ".join(x).encode("utf-8"))
                                               .hexdigest() for x in both)))
                yield pd.DataFrame(out, columns=["n_tokens", "ids_sha256", "decoded_sha256"]
                                   ).assign(doc_id=part["doc_id"].to_numpy())

    return texts(documents).mapInPandas(
        digest, "n_tokens long, ids_sha256 string, decoded_sha256 string, doc_id long").select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None
                      ) -> DataFrame:
    """Token counts and digests of all documents; ``vocabulary`` defaults to TOKENIZER_DIR's file."""
    return token_digests(read(spark, folder, "documents"), vocabulary or default_vocabulary())


def default_vocabulary() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
