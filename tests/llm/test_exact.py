"""Operators with exact results: token files, vector search, mixing, URL rules and page texts."""

from __future__ import annotations

import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from apuracao.llm import mixing, page_text, token_files, top_search, urls


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_hold_every_text(spark, odd_documents, scratch_dir, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    files = token_files.write_token_files(odd_documents, f"file://{scratch_dir}/t", path, 1, whole_texts="byte" in name)
    found = [tuple(r) for r in token_files.read_token_files(files).collect()]
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for row in sorted(odd_documents.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0)):
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(found, key=lambda r: r[1]) == expected
    empty = token_files.write_token_files(odd_documents.limit(0), f"file://{scratch_dir}/e", path, 1)
    assert token_files.read_token_files(empty).count() == 0


def test_punctuation_is_encoded_as_in_the_whole_text():
    spec = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    texts = pa.array(["Hi!!! hi hi! x<|endoftext|>, <|endoftext|>.", "don't dogs'. a' s it's.' y'll' ...", "é, É. Σας. a≠ b= ́ 12, a_b_ ﬁ."])
    whole, words = (token_files.Encoder(spec, 1, whole_texts) for whole_texts in (True, False))
    assert words.encode(texts) == words.encode(texts) == whole.encode(texts)


def test_search_equals_brute_force(spark):
    chance = np.random.default_rng(2)
    rows = [(k, chance.normal(0, 0.3, 12).round(1).tolist()) for k in range(300)]
    odd = [(300, None), (301, [math.nan] * 12), (302, [None] * 12), (None, [1.0] * 12), (5, rows[5][1]), (303, [0.5])]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    known = {k: np.floor(256 * np.array(v + [0.0] * (12 - len(v)))).astype(int) for k, v in [*rows, odd[-1]]}
    expected = [(q, rank + 1, k, -score) for q in range(0, 300, 10) for rank, (score, k) in enumerate(
        sorted((-int(known[q] @ v), k) for k, v in known.items() if k != q)[:5])]
    found = top_search.search_top(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.where("query_id < 300").collect())) == expected
    assert top_search.search_top(vectors.limit(0), F.lit(True)).count() == 0


def test_mix_keeps_all_documents_and_the_limit(spark, write_text, odd_documents):
    rows = [(k, write_text(k, 20), "large" if k % 10 else "small") for k in range(2000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), repetition_limit=2.5)
    counts = {r["source"]: r for r in mixed.groupBy("source").agg(
        F.count("*").alias("rows"), F.countDistinct("doc_id").alias("docs"), F.max("copy").alias("copies")).collect()}
    assert tuple(counts["large"])[1:] == (1800, 1800, 1)
    assert counts["small"]["docs"] == 200 and counts["small"]["copies"] == 3 and abs(counts["small"]["rows"] - 500) <= 1
    assert mixing.mix_sources(odd_documents, repetition_limit=1.0).count() == odd_documents.count()
    assert mixing.mix_sources(odd_documents.limit(0), target_entropy=0.5).count() == 0


def test_exponent_meets_the_entropy(spark):
    shares = [0.7, 0.2, 0.1]
    exponent = mixing.find_exponent(spark.createDataFrame([(s,) for s in shares], "share double"), target_entropy=1.0)
    weights = np.array(shares) ** exponent / (np.array(shares) ** exponent).sum()
    assert abs(-(weights * np.log(weights)).sum() - 1.0) < 1e-4


def test_urls_by_rule_and_reputation(spark):
    rules = {"bad.org/": "block", "news.bad.org/ok/": "allow", "mixed.com/x/": "block"}
    rows = [("http://A.bad.org/1", "bad.org/", "block"), ("http://news.bad.org/ok/2?q", "news.bad.org/ok/", "allow"),
            ("http://notbad.org/", None, "allow"), ("x", None, "allow"), (None, None, "allow"), ("http://bad.org", None, "block")]
    rows += [(f"http://bad.org/{k}", "bad.org/", "block") for k in range(50)]
    rows += [(f"http://mixed.com/{k}", None, "allow") for k in range(50)] + [("http://mixed.com/x/", "mixed.com/x/", "block")]
    pages = spark.createDataFrame([(k, r[0]) for k, r in enumerate(rows)], "page_id long, url string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in urls.judge_urls(pages, rules).collect()}
    assert found == {k: r[1:] for k, r in enumerate(rows)}
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_page_text_leaves_out_what_surrounds_it(spark, write_text):
    def page(k, main):
        return (f"<html><head><title>t{k}</title><script>'</p>'</script></head><body class='has-sidebar'><nav>{write_text(k, 3)}"
                f"</nav><{main}><h1>Head&amp;line {k}</h1><p>One <b>bo</b>ld\n text {write_text(k, 9)}<p>Subscribe today"
                f"<div class='comments'>reader {k}</div></{main}><div id='cookieNotice'>ok</div><footer>f</footer>")
    for main in ("article", "div"):
        rows = [(k, "http://a.org/", page(k, main)) for k in range(40)] + [(98, None, None), (99, "http://a.org/", "")]
        pages = spark.createDataFrame(rows, "page_id long, url string, html string")
        found = {r["page_id"]: r["text"] for r in page_text.extract_pages(pages).collect()}
        assert found == {**{k: f"Head&line {k} One bold text {write_text(k, 9)}" for k in range(40)}, 98: "", 99: ""}


def main_text(*pages):
    return page_text.main_texts(list(pages))


@pytest.mark.parametrize("size", [2, 3, 19, 40])
def test_hosts_of_any_size_learn_their_notices(write_text, size):
    """Constant notices without telling names, heavier than the articles; one page is a copy with a changed word."""
    notice = write_text(999, 60)
    articles = [f"{write_text(k, 20)} {write_text(k + 500, 20)}" for k in range(size)]
    articles.append(articles[0].replace(articles[0].split()[7], "changed"))
    found = main_text(*(f"<body><p>{notice}</p><div><h1>{a[:90]}</h1><p>{a}</p></div><p>Call us" for a in articles))
    assert found == [f"{a[:90].strip()} {a}" for a in articles]


def test_copies_alone_keep_their_text(write_text):
    article = [write_text(k, 15) for k in range(5)]
    changed = [*article[:2], article[2].replace(article[2].split()[3], "changed"), *article[3:]]
    pages = ["".join(f"<p>{line}</p>" for line in lines) for lines in (article, article, changed)]
    assert main_text(*pages) == [" ".join(lines) for lines in (article, article, changed)]


def test_unusual_pages():
    assert main_text("<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>end") == ["deep end"]
    assert main_text("<form action='/'><div><nav>menu</nav><h1>Head</h1><p>Text</p><form>mail</form></div></form>") == ["Head Text"]
    assert main_text("<button>Menu<article><h1>Head</h1><p>Text</p></article>") == ["Head Text"]
    assert main_text("<article><pre><span class='hljs-comment'># note</span>\nx = 1</pre></article>") == ["# note x = 1"]
    assert main_text("<article><p>Text</p><form><p>Your mail</p></form></article>") == ["Text"]


def test_long_lists_of_records_are_aligned_quickly():
    pages = ["<dl>" + "".join(f"<dt>term {k}<dd>meaning {k} of {n}" for k in range(5000)) + "</dl>" for n in range(2)]
    roots = [page_text.Slot([page_text.Page(html).root]) for html in pages]
    assert [a.name.strip() for a, _ in page_text.match_trees(*roots)] == ["html", "dl", "dd", "dt"]


def most_pairs(left, right):
    """Size of the best alignment, found by trying every way to skip or pair the first children."""
    def rows(a, b):
        if not a or not b:
            return 0
        return max(rows(a[1:], b), rows(a, b[1:]), most_pairs(a[0], b[0]) + rows(a[1:], b[1:]) if a[0].name == b[0].name else 0)
    return 1 + rows(left.children, right.children) if left.name == right.name else 0


def test_alignment_equals_brute_force():
    chance = random.Random(3)

    def tree(depth):
        return "".join(f"<div class={chance.choice('abcdefg')}>{tree(depth - 1)}</div>" for _ in range(chance.randrange(5))) if depth else ""
    for _ in range(150):
        left, right = (page_text.Slot([page_text.Page(tree(3)).root]) for _ in range(2))
        assert len(page_text.match_trees(left, right)) == most_pairs(left, right)
