"""Personal data: weak supervision over candidate spans.

Fixed patterns give the base spans. Wider patterns propose further candidates. Regex, gazetteer and
context labelers vote on every candidate; expectation-maximisation estimates how reliable each
labeler is for each kind, without labelled data. The resulting probabilities train a logistic
classifier of votes and shape, which decides on the candidates beyond the base spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.common import checkpointed, read, texts

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Wider patterns: written-out addresses, national phone numbers, social security numbers, IBANs.
WIDER = (
    ("email", re.compile(r"(?<!\w)[\w.+-]{2,64} ?[\[(]at[\])] ?[\w-]+(?: ?(?:\.|[\[(]dot[\])]) ?"
                         r"[A-Za-z]{2,12})+(?!\w)")),
    ("phone", re.compile(r"(?<![\w.+-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])")),
    ("ssn", re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")),
    ("iban", re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")),
)
ALL_KINDS = (*KINDS, "ssn", "iban")

#: Words that speak for a kind when they stand shortly before a span, and words that speak against.
CUES = {
    "email": ("mail", "contact", "write", "reach"),
    "ip": ("ip", "host", "server", "address", "login"),
    "card": ("card", "visa", "credit", "payment", "amex"),
    "phone": ("phone", "tel", "call", "fax", "mobile", "cell", "whatsapp"),
    "ssn": ("ssn", "social security", "tax"),
    "iban": ("iban", "account", "bank", "transfer"),
}
AGAINST = ("version", "isbn", "issn", "order", "section", "figure", "serial", "model", "doi")
#: Top-level domains and country prefixes that are common in real contact data.
DOMAINS = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "it", "nl", "eu")
COUNTRIES = ("AT", "BE", "CH", "DE", "DK", "ES", "FI", "FR", "GB", "IE", "IT", "NL", "NO", "PL",
             "PT", "SE")
CONTEXT_CHARS = 40
LABELERS = 4


def luhn(digits: str) -> bool:
    """Whether a digit string passes the card checksum."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses; each starts at the run of name characters that ends at its ``@``."""
    last = 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            last = match.end()
            yield start, last


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the fixed patterns that pass their checks, by kind and then by start."""
    found = [("email", *span) for span in _emails(text)]
    for match in _IP.finditer(text):
        parts = [p.lstrip("0") for p in match.group().split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = _digits(match.group())
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(match.group())) <= 15:
            found.append(("phone", *match.span()))
    return found


def _checked(kind: str, value: str, digits: str) -> int:
    """The regex labeler: the strict format of the kind."""
    if kind == "card":
        return 1 if luhn(digits) else -1
    if kind == "ssn":
        return -1 if value[:3] in ("000", "666") or value[0] == "9" or digits[3:5] == "00" else 1
    if kind == "iban":
        plain = value.replace(" ", "")
        number = "".join(str(int(c, 36)) for c in plain[4:] + plain[:4])
        return 1 if int(number) % 97 == 1 else -1
    if kind == "phone":
        return 1 if len(set(digits)) > 2 else -1
    return 1


def _known(kind: str, value: str, digits: str) -> int:
    """The gazetteer labeler: known domains, countries, card issuers and area codes."""
    if kind == "email":
        return 1 if re.split(r"[^A-Za-z]+", value)[-1].lower() in DOMAINS else -1
    if kind == "iban":
        return 1 if value[:2] in COUNTRIES else -1
    if kind == "card":
        return 1 if digits[0] in "3456" else -1
    if kind == "phone" and not value.startswith("+"):
        return 1 if digits[0] not in "01" else -1
    return 0


def votes(kind: str, text: str, start: int, end: int) -> str:
    """One letter per labeler (+, - or 0) and two of shape: length and neighbouring characters."""
    value, before = text[start:end], text[max(0, start - CONTEXT_CHARS):start].lower()
    digits = _digits(value)
    cued = 1 if any(c in before for c in CUES[kind]) else 0
    doubted = -1 if any(c in before for c in AGAINST) else 0
    given = (_checked(kind, value, digits), _known(kind, value, digits), cued, doubted)
    glued = (start > 0 and text[start - 1].isalnum()) or (end < len(text) and text[end].isalnum())
    return "".join("-0+"[v + 1] for v in given) + str(min(len(value) // 8, 4)) + "ng"[glued]


def candidates(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans of the wider patterns that overlap no base span and not each other."""
    found = [(m.start(), m.end(), kind) for kind, pattern in WIDER for m in pattern.finditer(text)]
    taken = sorted((start, end) for _, start, end in base)
    new, last, i = [], 0, 0
    for start, end, kind in sorted(found):
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if start >= last and not (i < len(taken) and taken[i][0] < end):
            new.append((kind, start, end))
            last = end
    return new


def labelled_spans(documents: DataFrame) -> DataFrame:
    """doc_id and its spans (kind, start, end, base, votes); a null text has none."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            spans = []
            for text in rows["text"]:
                base = base_spans(text)
                spans.append([{"kind": k, "start": a, "end": b, "base": n == 0,
                               "votes": votes(k, text, a, b)}
                              for n, own in enumerate((base, candidates(text, base)))
                              for k, a, b in own])
            yield pd.DataFrame({"doc_id": rows["doc_id"], "spans": spans})

    return texts(documents).mapInPandas(
        scan, "doc_id long, spans array<struct<kind:string,start:long,end:long,base:boolean,"
              "votes:string>>")


def estimate(patterns: list[str], counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Probability that spans with each vote pattern are personal data, by EM.

    Labelers are independent given the truth; each has its own rates of + and - for true and for
    false spans. They start as better than chance.
    """
    given = np.array([["-0+".index(v) for v in p[:LABELERS]] for p in patterns])
    rates = np.array([[[0.5, 0.3, 0.2], [0.1, 0.4, 0.5]]] * LABELERS)  # labeler, truth, vote
    share = 0.5
    for _ in range(steps):
        odds = np.log(share / (1 - share)) + sum(
            np.log(rates[j, 1, given[:, j]] / rates[j, 0, given[:, j]]) for j in range(LABELERS))
        truth = 1 / (1 + np.exp(-odds))
        share = float(np.clip((truth * counts).sum() / counts.sum(), 0.02, 0.98))
        for j in range(LABELERS):
            for t, weight in enumerate(((1 - truth) * counts, truth * counts)):
                own = np.bincount(given[:, j], weights=weight, minlength=3) + 1
                rates[j, t] = own / own.sum()
    return truth


def _features(kind: str, pattern: str) -> np.ndarray:
    row = np.zeros(1 + len(ALL_KINDS) + 3 * LABELERS + 5 + 1)
    row[0] = row[1 + ALL_KINDS.index(kind)] = 1
    at = 1 + len(ALL_KINDS)
    for j in range(LABELERS):
        row[at + 3 * j + "-0+".index(pattern[j])] = 1
    row[at + 3 * LABELERS + int(pattern[LABELERS])] = 1
    row[-1] = pattern[-1] == "g"
    return row


def train_classifier(spans: DataFrame) -> dict[str, float]:
    """Probability of personal data for each ``kind votes`` that occurs.

    Spans are counted by kind and vote pattern in Spark; the model is fitted on those counts, of
    which there are at most a few thousand whatever the number of documents.
    """
    rows = (spans.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes").count()
            .orderBy("kind", "votes").collect())
    if not rows:
        return {}
    truth = np.zeros(len(rows))
    counts = np.array([r["count"] for r in rows], float)
    for kind in ALL_KINDS:
        own = [i for i, r in enumerate(rows) if r["kind"] == kind]
        if own:
            truth[own] = estimate([rows[i]["votes"] for i in own], counts[own])
    x = np.array([_features(r["kind"], r["votes"]) for r in rows])
    weights, beta = np.log1p(counts), np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps of a ridge-penalised logistic regression
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (weights * (truth - p)) - 0.1 * beta
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta))
        beta += np.linalg.solve(curve, slope)
    scores = 1 / (1 + np.exp(-x @ beta))
    return {f"{r['kind']} {r['votes']}": float(s) for r, s in zip(rows, scores)}


def find_personal_data(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """doc_id and the spans (kind, start, end, base, votes) that are personal data.

    Base spans always stay; candidates stay when the classifier gives them ``threshold`` or more.
    """
    spans = checkpointed(labelled_spans(documents))
    accepted = [key for key, p in train_classifier(spans).items() if p >= threshold]
    return spans.select("doc_id", F.filter("spans", lambda s: s["base"] | F.concat_ws(
        " ", s["kind"], s["votes"]).isin(accepted)).alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the base spans, all spans."""
    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for spans in rows["spans"]:
                base = [s for s in spans if s["base"]]
                ordered = sorted(spans, key=lambda s: (ALL_KINDS.index(s["kind"]), s["start"]))
                first, every = (",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in own)
                                for own in (base, ordered))
                out.append((*(sum(s["kind"] == k for s in base) for k in KINDS),
                            hashlib.sha256(first.encode()).hexdigest(), every))
            yield pd.DataFrame(out, columns=names[1:]).assign(doc_id=rows["doc_id"].to_numpy())

    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    types = ["long"] * (1 + len(KINDS)) + ["string", "string"]
    schema = ", ".join(f"{n} {t}" for n, t in zip(names[1:] + names[:1], types[1:] + types[:1]))
    found = find_personal_data(read(spark, folder, "documents"))
    return found.mapInPandas(report, schema).select(*names)
