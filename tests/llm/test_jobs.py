"""The columns that the corpus jobs return, against plain Python over the same rows.

All texts are put together for the tests; credentials and personal data in them are invented.
"""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest

from vitrine.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PARTS = ["password: ", "Token=", "api_key\" = '", "abcdefgh1", "short", "AKIA", "ABCDEFGH12345678", "0123456789abcdef" * 2, "ana", "@", "shop.example", ".com",
         "10.20.30.40", ".", "999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+55 (11) 91234-5678", "+1 2", " ", "\n", "word ", "é\U0001F600", "## ", "|"]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(11)
    made = {i: "".join(r.choice(PARTS) for _ in range(r.randrange(60))) for i in range(400)}
    again = " ".join(f"w{k}" for k in range(70))
    return {**made, 500: None, 501: "", 502: " \n\t", 503: f"{again}\n{again}\n\nend", 504: f"{again} end", 505: "a b " * 40, 506: "BENCH " * 3 + again}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    r = random.Random(3)
    documents = [(i, t, r.choice(["en", "de", None]), r.choice(["web", "web", "books", None]), "x", 1) for i, t in texts.items()]
    tables = {
        "documents": (documents, "doc_id long, text string, lang string, source string, id string, spans int"),
        "labels": ([(i, i % 2, int(i % 7 == 0)) for i in texts], "doc_id long, quality int, toxic int"),
        "benchmark": ([("b1", " ".join(f"W{k}" for k in range(20, 50))), ("b2", "bench bench"), ("b3", None), ("b4", "absent words")], "item_id string, text string"),
        "pages": ([(3, "u3", "same é"), (1, "u1", "same é"), (2, None, None), (4, "u4", ""), (5, "u5", "own")], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def digest(spans):
    """The hash of spans (start, place, end, kind)."""
    return hashlib.sha256(",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)).encode()).hexdigest()


def compare_spans(found, texts, kinds, spans_of):
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        spans = [(start, place, end, kind) for place, kind in enumerate(kinds) for start, end in spans_of(kind, text or "")]
        count = Counter(s[3] for s in spans)
        assert [found[i][f"n_{kind}"] for kind in kinds] == [count[kind] for kind in kinds], text
        assert found[i].base_sha256 == digest(spans), text


def test_secrets(spark, folder, texts):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)

    def spans(kind, text):
        if kind == "assign":
            return [m.span() for m in assign.finditer(text) if len(m[2]) >= 8]
        pattern, least = {"access": ("AKIA[A-Z0-9]+", 16), "hex": ("[0-9a-f]+", 32)}[kind]
        return [m.span() for m in re.finditer(pattern, text) if len(m[0]) >= least]

    compare_spans(by_id(jobs.document_secrets(spark, folder)), texts, ["assign", "access", "hex"], spans)


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data(spark, folder, texts):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in match.split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]

    def spans(kind, text):
        return [m.span() for m in re.finditer(patterns[kind], text) if holds(kind, m[0])]

    compare_spans(by_id(jobs.document_personal_data(spark, folder)), texts, list(patterns), spans)


def test_rules(spark, folder, texts):
    found = by_id(jobs.document_rules(spark, folder))
    for i, text in texts.items():
        text = text or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed), text
        assert not (failed and r.kept)


def test_contamination(spark, folder, texts):
    found = by_id(jobs.contaminated_documents(spark, folder))
    assert found.keys() == texts.keys()
    both, one, none = (hashlib.sha256(x.encode()).hexdigest() for x in ("b1,b2", "b1", ""))
    assert tuple(found[503])[1:] == (141, 60, 1, one, True)
    assert tuple(found[506])[1:] == (73, 33, 2, both, True)
    assert tuple(found[500])[1:] == (0, 0, 0, none, False)


def test_archived_pages(spark, folder):
    def sha1(text):
        return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()

    found = {k: tuple(r)[1:] for k, r in by_id(jobs.archived_pages(spark, folder), "page_id").items()}
    assert found == {1: (7, sha1("same é"), "response", None), 3: (7, sha1("same é"), "revisit", 1), 2: (0, sha1(""), "response", None),
                     4: (0, sha1(""), "revisit", 2), 5: (3, sha1("own"), "response", None)}


def test_tokens(spark, folder, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    found = by_id(jobs.document_tokens(spark, folder, limit=100))
    for i, text in texts.items():
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), n, n > 100)


def test_mix(spark, folder, texts):
    found = by_id(jobs.mixed_documents(spark, folder))
    assert {i: r["size"] for i, r in found.items()} == {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    assert all(r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size for r in found.values())
    taken = Counter()
    for r in found.values():
        taken[r.source_size, r.target] += r.taken
    assert sum(target for _, target in taken) == pytest.approx(1.5 * sum(r["size"] for r in found.values()))
    assert all(abs(n - target) <= 0.05 * target + 50 for (_, target), n in taken.items())


@pytest.mark.parametrize("job", [jobs.document_quality, jobs.document_toxicity])
def test_labels_are_held_out_by_id(spark, folder, texts, job):
    found = by_id(job(spark, folder))
    assert {i: r.held_out for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts}
    if job is jobs.document_quality:
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.values())
