"""Quality measures and secret spans against plain Python readings of their rules."""

import hashlib
import random
import re
from collections import Counter

from slaclock.llm.quality_rules import ablation, passes, quality_ledger
from slaclock.llm.secret_scan import find_secrets, labelled_strings, learn_ratios, redact_documents, secrets_of_documents

WORD = re.compile("[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + j for i, w in enumerate(windows) if w in often for j in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def texts(spark, folder):
    made_up = [None, "", " \n ", "a a a a", "a b c a b c\nx\nx\n x\nx", "one two", "é\x0b\x1cü|<>", "z " * 4000, "x\n" * 500]
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("text").collect()
    return list(enumerate(made_up + [r.text for r in rows]))


def test_measures(spark, doc_rows, sf01):
    rows = texts(spark, sf01)
    ledger = quality_ledger(doc_rows(rows)).cache()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in ledger.collect()}
    assert got == {doc: measures(text) for doc, text in rows}
    failed = {r.rule: r for r in ablation(ledger).collect()}
    short = [doc for doc, m in got.items() if m[0] < 50]
    assert failed["few_words"].n_failed == len(short)
    assert failed["few_words"].n_failed_alone == ledger.where("failures = 1").count()
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    judged = ledger.withColumn("doc_id", ledger.doc_id - 9).join(labels, "doc_id").where("n_words >= 50 and quality = 1")
    assert judged.where(passes()).count() >= 0.99 * judged.count()


FORMS = (("assign", re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
          lambda m: len(m[2]) >= 6),
         ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20), ("hex", re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24))


def test_secret_spans(spark, sf01, tmp_path):
    rnd = random.Random(3)
    random_key = "".join(rnd.choice("ABCDEFGHJKabcdefghjkmnp0123456789") for _ in range(36))
    # Credentials made up for the test.
    made_up = [None, "", "é😀 Password: 'abc' token=token:longvalue1 API_KEY = \"zz.99-x_y\"", "AKIA" + "Q7" * 9 + " AKIASHORT " + "0af" * 9,
               f"key {random_key} after", "token token secret=" + "ab12" * 8 + " apikey:x", "thingthingthingthingthing-and-thingthing", "hex" + "f" * 23]
    real = [r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").select("text").collect()]
    rows = list(enumerate(made_up + real))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in secrets_of_documents(spark, str(tmp_path)).collect()}
    for doc, text in rows:
        found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern, fits) in enumerate(FORMS)
                 for m in pattern.finditer(text or "") if fits(m)]
        base = [s for _, _, s in sorted(found)]
        assert [s for s in got[doc].spans.split(",") if s and not s.startswith("random")] == base, text
        assert got[doc].base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert (got[doc].n_assign, got[doc].n_access, got[doc].n_hex) == tuple(sum(s.startswith(k) for s in base) for k, _, _ in FORMS)
    assert got[4].spans == "random:4:40" and got[6].spans == ""
    extra = sum("random" in got[doc].spans for doc, _ in rows[len(made_up):])
    assert extra <= 0.02 * len(real)


def test_redaction(spark, doc_rows):
    docs = doc_rows([(1, "a token = \"0123456789abcdef0123456789abcdef\" b"), (2, None), (3, "plain")])
    got = {r.doc_id: r.text for r in redact_documents(docs).collect()}
    assert got == {1: "a [SECRET]\" b", 2: None, 3: "plain"}
    none = doc_rows([])
    assert find_secrets(none, learn_ratios(labelled_strings(none))).collect() == quality_ledger(none).collect() == []


def test_many_secrets_in_one_text(spark, doc_rows):
    """A made-up text of 100,000 hexadecimal values and passwords; it must not take time with the square of their number."""
    text = " ".join(f"{i:024x}" if i % 2 else f"é token={i:09d}" for i in range(100_000))
    rows = redact_documents(doc_rows([(1, text)])).collect()
    assert rows[0].text == " ".join("[SECRET]" if i % 2 else "é [SECRET]" for i in range(100_000))


def test_identifiers_are_told_from_random_keys(spark, doc_rows, sf01):
    """Made-up keys and identifiers; only the keys may be marked, and none that an assignment covers counts twice."""
    rnd = random.Random(8)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rnd.choice(alphabet) for _ in range(rnd.choice([24, 32, 40]))) for _ in range(200)]
    plain = ["12345678901234567890", "products/item-12345-blue-shoes", "20240115T103000-20240116T103000", "123e4567-e89b-12d3-a456-426614174000",
             "2024-01-15T10-30-00-backup", "getElementsByClassName/internal", "token=" + keys[0] + "." + keys[1]]
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    ratios = learn_ratios(labelled_strings(docs))
    found = {r.doc_id: [s.kind for s in r.secrets] for r in find_secrets(doc_rows(list(enumerate(plain + keys))), ratios).collect()}
    assert [found[i] for i in range(len(plain))] == [[]] * 6 + [[0]]
    assert sum(found[len(plain) + i] == [3] for i in range(len(keys))) >= 198
