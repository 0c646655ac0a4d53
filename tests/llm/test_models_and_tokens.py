"""Tokens against the tokeniser library, personal data against plain patterns, classifiers on held-out texts."""

import os
import random
import re

import pandas as pd
import regex
import tiktoken
from pyspark.sql import functions as F

from marketlens.llm import byte_bpe, quality, toxicity
from marketlens.llm.pii import find_personal_data
from tests.llm.rows import documents, odd_texts, prose


def test_byte_bpe(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(8)
    texts = odd_texts() + [prose(rng, 50) for _ in range(20)] + [
        "I'll say it's 42% o'clock \x85   x\n\n\n  y ", "<|endoftext|>", "".join(rng.choice("abcdeéñ") for _ in range(3000))]
    docs = documents(spark, texts)
    want = {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    for frequent in (1, 500):
        encoded = byte_bpe.encode(docs, ranks, frequent)
        rows = encoded.select("doc_id", "ids", ranks.decode("ids").alias("back"), "decoded").collect()
        assert {r.doc_id: r.ids for r in rows} == want
        assert all(bytes(r.back) == (texts[r.doc_id] or "").encode() for r in rows)
    words = sorted({w for t in texts for w in re.findall(r" ?\w+", t or "") if len(w) < 30 and len(regex.findall(byte_bpe.SPLIT, w)) == 1})
    table = spark.createDataFrame([(w,) for w in words], "word string")
    folded = table.select("word", byte_bpe.word_ids(F.encode("word", "UTF-8"), byte_bpe.rank_map(ranks)).alias("ids")).collect()
    assert {r.word: r.ids for r in folded} == {w: library.encode_ordinary(w) for w in words}
    assert byte_bpe.encode(docs.where("doc_id < 0"), ranks).count() == 0


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _plain_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and _luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                yield kind, m.start(), m.end()


def test_personal_data(spark):
    """The addresses, numbers and passwords are made up for the test."""
    rng = random.Random(9)
    parts = ["ann.b@mail.example.com", "a@b.c_d@e.f", "x@y", "@", "12.9.255.1", "1.2.3.4.5.6.7.8", "300.1.1.1", "1.2.3", "007.0.0.1",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111", "+1 (555) 010-9999", "+12", "+49 30 (1234) 5678.",
             "+1 2+3 456 789 012", "🙂é", "10 20 30", "0000000000000", "1  2", "a.b@c.d.@e.f"]
    texts = [t for t in odd_texts() if len(t or "") < 6000]
    texts += [" ".join(rng.choice(parts + WORDS_ONLY) for _ in range(30)) for _ in range(150)]
    texts += ["".join(rng.choice("1234567890 .-+()@ab") for _ in range(200)) for _ in range(100)]
    texts += [f"{prose(rng, 5)} password={rng.randrange(16 ** 18):018x} {prose(rng, 5)}" for _ in range(60)] + ["0" * 30_000]
    got = {r.doc_id: r.spans for r in find_personal_data(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in got[i] if s.strict] == list(_plain_spans(t or "")), t
    passwords = range(len(texts) - 61, len(texts) - 1)
    assert sum(any(s.kind == "secret" for s in got[i]) for i in passwords) > 50


WORDS_ONLY = ["river", "stone", "internationalisation", "paper"] * 3


def test_toxicity_on_held_out_texts():
    """The offending words are made up for the test."""
    rng = random.Random(10)

    def text(toxic):
        sentences = [prose(rng, 8) for _ in range(rng.randrange(2, 15))]
        if toxic:
            sentences[rng.randrange(len(sentences))] += " you " + rng.choice(["blorgface", "blorgish", "snurfel"])
        return ". ".join(sentences)

    labels = [i % 3 == 0 for i in range(900)]
    texts = [text(y) for y in labels]
    model = toxicity.fit(texts[:600] + [None, ""], labels[:600] + [False, False])
    scored = [model.score(t) for t in texts[600:]]
    assert sum((s >= 0.5) == y for (s, _), y in zip(scored, labels[600:])) >= 295
    for t, (s, offending) in zip(texts[600:], scored):
        assert all("blorg" in t[o["start"]:o["end"]] or "snurfel" in t[o["start"]:o["end"]] for o in offending) or s < 0.9
    assert model.score(None)[0] == model.score("")[0] == 0
    assert toxicity.fit([], []).score("anything at all")[0] < 0.01


def test_toxicity_of_odd_rows(spark):
    texts = odd_texts()
    rows = toxicity.score_toxicity(documents(spark, texts), toxicity.SentenceModel({"a ": 9.0}, -5.0)).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts))) and all(0 <= r.score <= 1 for r in rows)
    assert {r.doc_id for r in rows if r.score >= 0.5} == {i for i, t in enumerate(texts) if re.search(r"\b[aA]\b", t or "")}


def test_quality_on_held_out_pages(spark):
    rng = random.Random(11)

    def page(i):
        good = i % 3 > 0
        text = prose(rng, 60) if good else " ".join(w + rng.choice("#|%") * 2 for w in prose(rng, 60).split())
        return {"doc_id": i, "text": text, "lang": "en", "source": f"s{i % 5 + 5 * good}", "n_chars": len(text), "label": int(good)}

    pages = pd.DataFrame([page(i) for i in range(900)])
    model = quality.co_train(pages[:200], pages[200:600].drop(columns="label"))
    docs = spark.createDataFrame(pages[600:])
    rows = quality.score_quality(docs, model, keep_from=0.5).collect()
    assert sum(r.kept == (r.doc_id % 3 > 0) for r in rows) >= 290
    odd = quality.score_quality(documents(spark, odd_texts(), lambda i: None), model).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r.score <= 1 for r in odd)
    fitted = quality.fit_on(spark.createDataFrame(pages.assign(doc_id=range(len(pages)), label=pages["label"].where(pages.index < 200).astype(float))))
    assert fitted.views is not None
    assert quality.fit_on(spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long, label int")).constant == 0.5
    assert quality.co_train(pages[:3], pages[:0]).score(*quality.views_of(pages[:2]))[0].tolist() == [2 / 3, 2 / 3]


def test_quality_learns_from_all_unlabelled_pages(spark):
    rng = random.Random(15)
    # Made up for the test: only a few pages, which stand last by hash, hold the word that the page view can teach.
    rare = {r.id for r in spark.range(80, 6100).orderBy(F.xxhash64("id").desc()).limit(100).collect()}
    pages = pd.DataFrame([{"doc_id": i, "text": ("zebra " if i % 2 else "#### ") * 8 if i in rare else prose(rng, 8) + (" fine" if i % 2 else " ####"),
                           "lang": "en", "source": f"s{i % 2}" if i < 80 or i in rare else "other", "n_chars": 60,
                           "label": float(i % 2)} for i in range(6100)])
    known = spark.createDataFrame(pages[:80])
    model = quality.fit_on(known, spark.createDataFrame(pages.drop(columns="label")), known)
    zebra = quality.views_of(pages[pages["doc_id"].isin(rare) & (pages["label"] == 1)][:1])[0]
    assert model.views[0].logit(zebra)[0] > quality.fit_on(known).views[0].logit(zebra)[0] + 1
