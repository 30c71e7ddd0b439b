"""Find personal data with weak supervision: labelers vote, their reliability is estimated, a classifier decides.

Patterns propose spans. Four labelers vote for or against each or abstain: its shape, a check of its
digits, a gazetteer of known prefixes and endings, and the words before it. Expectation-maximisation
over the corpus-wide counts of vote patterns estimates how reliable each labeler is, without labelled
data. The resulting probabilities train a classifier on all features of a span, which decides about
spans that no strict pattern settles.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import map_texts, saved, text_id

#: Strict kinds, whose matches always count, then loose ones that the classifier decides about.
STRICT, LOOSE = ("email", "ip", "card", "phone"), ("local_phone", "national_id", "account")
KINDS = STRICT + LOOSE
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ -])[0-9]{3,5}[ -][0-9]{4}(?![0-9.-])")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
DIGIT = re.compile("[0-9]")
#: Words that announce each kind, in the 40 characters before a span.
CONTEXT = {
    "email": r"e-?mail|contact|write to|correo|courriel", "ip": r"\bip\b|address|host|server|login",
    "card": r"card|visa|credit|tarjeta|carte|karte", "phone": r"phone|tel\b|call|mobile|fax|telefon",
    "local_phone": r"phone|tel\b|call|mobile|fax|telefon", "national_id": r"ssn|social security|national id|tax id",
    "account": r"account|iban|card|konto|cuenta|compte",
}
CONTEXT = {kind: re.compile(words, re.IGNORECASE) for kind, words in CONTEXT.items()}
#: First digits of payment cards by network, and endings of mail domains.
CARD_STARTS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
MAIL_ENDINGS = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "br")
#: Least probability at which a loose span counts.
LEAST_PROBABILITY = 0.9
#: Votes are 0 against, 1 abstain, 2 for. A span's code packs its kind, votes, length class and surroundings.
VOTERS, LENGTHS = 4, 3
CODES = len(KINDS) * 3**VOTERS * LENGTHS * 2

SPAN = "struct<start: int, place: int, end: int, kind: string, code: int>"


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from each @ outwards, so that long runs of letters cost nothing."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def _proposals(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, digits) of every span that a pattern proposes."""
    found = [(start, end, "email", "") for start, end in _emails(text)] if "@" in text else []
    if not DIGIT.search(text):
        return found
    found += [(*m.span(), "ip", m[0]) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for m in NUMBER.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19:
                found.append((*m.span(), "card" if _luhn(digits) else "account", digits))
    for kind, pattern in (("phone", PHONE), ("local_phone", LOCAL_PHONE), ("national_id", NATIONAL_ID)):
        for m in pattern.finditer(text) if kind != "phone" or "+" in text else ():
            digits = "".join(DIGIT.findall(m[0]))
            if kind != "phone" or 10 <= len(digits) <= 15:
                found.append((*m.span(), kind, digits))
    return found


def _code(text: str, start: int, end: int, kind: str, digits: str) -> int:
    """The features of a span as one number below ``CODES``."""
    shown = text[start:end]
    shape = 2 if kind in STRICT or kind == "national_id" else 1 if kind == "local_phone" else 0
    if kind == "email":
        check, known = 2 if ".." not in shown else 0, 2 if shown.rpartition(".")[2].lower() in MAIL_ENDINGS else 1
    elif kind == "ip":
        check, known = 2, 0 if shown.startswith(("0.", "127.", "255.")) else 1
    elif kind in ("card", "account"):
        check, known = 2 if kind == "card" else 0, 2 if digits.startswith(CARD_STARTS) else 0
    else:
        check, known = 0 if len(set(digits)) < 3 else 1, 0 if digits.startswith("000") else 1
    context = 2 if CONTEXT[kind].search(text, max(0, start - 40), start) else 1
    apart = (start == 0 or text[start - 1].isspace()) and (end == len(text) or not text[end].isalnum())
    code = KINDS.index(kind)
    for vote in (shape, check, known, context):
        code = code * 3 + vote
    return (code * LENGTHS + min(LENGTHS - 1, (end - start) // 12)) * 2 + apart


def find_spans(text: str | None) -> list[dict]:
    """All proposed spans of a text in order, with their codes; loose ones only where no strict one lies."""
    proposed = _proposals(text or "")
    strict = sorted((s, e) for s, e, kind, _ in proposed if kind in STRICT)
    starts, reach = [s for s, _ in strict], list(accumulate((e for _, e in strict), max))

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or reach[before - 1] <= start

    kept = [p for p in proposed if p[2] in STRICT or free(p[0], p[1])]
    spans = [{"start": s, "place": KINDS.index(k), "end": e, "kind": k, "code": _code(text, s, e, k, d)} for s, e, k, d in kept]
    return sorted(spans, key=lambda s: (s["start"], s["place"]))


def _features(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(votes, indicator features) of span codes."""
    rest, apart = np.divmod(codes, 2)
    rest, length = np.divmod(rest, LENGTHS)
    votes = np.stack([rest // 3**k % 3 for k in reversed(range(VOTERS))], 1)
    kind = rest // 3**VOTERS
    parts = [kind[:, None] == np.arange(len(KINDS)), length[:, None] == np.arange(LENGTHS), apart[:, None] == 1,
             np.ones((len(codes), 1)), *(votes[:, [k]] == np.arange(3) for k in range(VOTERS))]
    return votes, np.concatenate(parts, 1).astype(np.float64)


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that spans with these votes are personal data, by expectation-maximisation.

    Labelers err independently given the truth. ``counts`` says how many spans cast each row of
    ``votes``; the first guess is the balance of votes for and against.
    """
    truth = 1 / (1 + np.exp(-(votes - 1).sum(1)))
    for _ in range(rounds):
        log_odds = np.log((counts @ truth + 1) / (counts @ (1 - truth) + 1))
        log_odds = np.full(len(votes), log_odds)
        for k in range(votes.shape[1]):
            cast = votes[:, [k]] == np.arange(3)
            yes, no = (counts * truth) @ cast + 1, (counts * (1 - truth)) @ cast + 1
            log_odds += np.log(yes / yes.sum() / (no / no.sum()))[votes[:, k]]
        truth = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return truth


def train_classifier(codes: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """The probability of every possible code, from a logistic regression on the labelers' estimates."""
    everything = _features(np.arange(CODES))[1]
    if not len(codes):
        return np.zeros(CODES)
    votes, x = _features(codes)
    truth, weights, share = estimate_reliability(votes, counts), np.zeros(x.shape[1]), np.sqrt(counts) / np.sqrt(counts).sum()
    for _ in range(rounds):
        weights += 2 * (x.T @ (share * (truth - 1 / (1 + np.exp(-x @ weights)))) - 0.001 * weights)
    return 1 / (1 + np.exp(-everything @ weights))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """(id, text_id, spans) for every row of ``docs``; spans in code points, ends exclusive.

    ``spans`` holds every match of the strict kinds and the loose ones that the classifier accepts.
    Null and empty texts have none. What is gathered on the driver is a count for each of at most
    ``CODES`` span codes, whatever the size of the corpus.
    """
    span = pa.struct([("start", pa.int32()), ("place", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("code", pa.int32())])

    def run(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([find_spans(text.as_py()) for text in texts], pa.list_(span))]

    keep = {"id": F.col(id_column), "text_id": text_id(F.col(text_column))}
    rows = saved(map_texts(docs, keep, F.col(text_column), run, f"spans array<{SPAN}>"), "personal-data")
    seen = rows.select(F.explode("spans.code").alias("code")).groupBy("code").count().toPandas().sort_values("code")
    chance = train_classifier(seen["code"].to_numpy(np.int64), seen["count"].to_numpy(np.float64))
    accepted = seen["code"][chance[seen["code"]] >= least_probability]
    accepted = F.array(*(F.lit(int(c)) for c in accepted)).cast("array<int>")
    return rows.select("id", "text_id", F.filter("spans", lambda s: (s["place"] < len(STRICT)) | F.array_contains(
        accepted, s["code"])).alias("spans"))
