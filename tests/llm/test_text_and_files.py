"""Languages, mixing, tokens, archives and page text: round trips, held-out accuracy and odd rows."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import random
import zipfile
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import html_text, language_id, mixing, token_files, token_rollup, warc_archives
from shoplens.llm.encoding import encoder
from shoplens.llm.storage import fresh_path


def test_language_of_held_out_documents(spark, sf001, odd_docs, no_docs):
    rows = language_id.run_language_id(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97 and all(0 <= r.score <= 1 for r in rows)
    model = language_id.train(odd_docs)
    kept = language_id.keep_identified(odd_docs, model)
    assert kept.columns == odd_docs.columns and {r.doc_id for r in kept.collect()} == {*range(4, 11)}
    nothing = language_id.train(no_docs)
    assert language_id.score_texts(["abc", None], nothing)[0] == ["und", "und"]


def test_batches_do_not_change_scores():
    rng = np.random.default_rng(0)
    model = language_id.LanguageModel(("a", "b"), np.log([.5, .5]), rng.normal(size=(64, 2)).astype(np.float32), 3)
    texts = ["one", "", None, "two three " * 9, "!"]
    together = language_id.score_texts(texts, model)
    alone = [language_id.score_texts([t], model) for t in texts]
    assert together[0] == [a[0][0] for a in alone] and np.allclose(together[1], [a[1][0] for a in alone])


def test_mix_meets_targets(spark, odd_docs, no_docs):
    rng = random.Random(1)
    docs = spark.createDataFrame(
        [(i, " w" * rng.randint(1, 90), s) for i, s in enumerate(rng.choices(["a", "b", "c", None], [8, 1, 4, 4], k=400))],
        "doc_id long, text string, source string")
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    taken = mixing.with_taken_words(sized, mixing.mixing_cuts(sized, (5, 2, 1))).collect()
    total, sums = sum(r.size for r in taken), {}
    for r in taken:
        assert 0 <= r.taken <= 3 * r.size
        sums.setdefault(r.source, [0, r.source_size, r.target])[0] += r.taken
    weight, capped = {"a": 5, "b": 2, "c": 1, None: 5}, set()
    while True:  # share out again until no source is above three times its size
        rate = (total - sum(3 * sums[s][1] for s in capped)) / sum(w for s, w in weight.items() if s not in capped)
        over = {s for s, w in weight.items() if s not in capped and rate * w > 3 * sums[s][1]}
        if not over:
            break
        capped |= over
    for source, (words, size, target) in sums.items():
        expected = 3 * size if source in capped else rate * weight[source]
        assert abs(target - expected) < 1e-6 and abs(words - target) <= 1
    mixed = mixing.mix_documents(docs)
    assert mixed.select(mixing.word_count("text").alias("n")).groupBy().sum("n").first()[0] == sum(r.taken for r in taken)
    assert mixing.mix_documents(odd_docs).columns == odd_docs.columns
    assert mixing.mix_documents(no_docs).count() == 0
    names = ["size", "copy", "taken", "target", "source_size", "epochs", "cut_key", "cut_id", "row", "key"]
    named = docs.select("*", *[F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names])
    assert all(r[n] == f"{n} {r.doc_id}" for r in mixing.mix_documents(named).collect() for n in names)


def test_encoder_equals_whole_text_encoding():
    path, rng = token_files.default_tokenizer(), random.Random(2)
    own, plain = encoder(path), Tokenizer.from_file(path)
    parts = [" ", "  ", "\n", "a", "Bc", "'", "'s", "1", ",", "é", "_", "\t", "<|endoftext|>", "　", "²"]
    for text in ("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)):
        assert np.frombuffer(own.encode(text), own.dtype).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, odd_docs, odd_rows, no_docs):
    plain, at = Tokenizer.from_file(token_files.default_tokenizer()), 0
    got = token_files.digest_token_files(odd_docs, token_files.default_tokenizer()).orderBy("start").collect()
    for (doc_id, text, *_), r in zip(sorted(odd_rows, key=lambda row: row[0]), got, strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(r) == (doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert token_files.digest_token_files(no_docs, token_files.default_tokenizer()).count() == 0


def test_rollup_batches_are_idempotent(spark):
    path = fresh_path(spark, "rollup-test")
    counts = spark.createDataFrame([(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, None, None, "v1", None)],
                                   "doc_id long, source string, lang string, tokenizer string, n_tokens long")
    newer = spark.createDataFrame([(1, "a", "en", "v2", 12)], counts.schema)
    for _ in range(2):
        token_rollup.commit_batch(token_rollup.inserts(counts), path, 1)
        token_rollup.commit_batch(token_rollup.deletes(counts.where("doc_id = 2")), path, 2)
    assert {tuple(r) for r in token_rollup.totals(spark, path).collect()} == {
        ("a", "en", "v1", 1, 10), (None, None, "v1", 1, 0)}
    token_rollup.commit_batch(token_rollup.revisions(counts.where("doc_id = 1"), newer), path, 3)
    assert {tuple(r) for r in token_rollup.totals(spark, path).collect()} == {
        ("a", "en", "v2", 1, 12), (None, None, "v1", 1, 0)}
    token_rollup.commit_batch(token_rollup.inserts(counts.limit(0)), path, 1)  # sent again, now empty
    token_rollup.commit_batch(token_rollup.inserts(counts.limit(0)), path, 2)
    assert {tuple(r) for r in token_rollup.totals(spark, path).collect()} == {
        ("a", "en", "v1", -1, -10), ("a", "en", "v2", 1, 12)}


def test_archives_round_trip(spark):
    pages = [(3, "http://a/x y", "<p>é"), (1, None, "<p>é"), (2, "u", None), (5, "u", ""), (7, "v", "z" * 300_000)]
    archives = warc_archives.write_archives(
        spark.createDataFrame(pages, "page_id long, url string, html string"), fresh_path(spark, "warc-test"))
    got = {r.page_id: tuple(r)[1:2] + tuple(r)[3:] for r in
           warc_archives.read_records(warc_archives.archive_index(archives)).collect()}
    assert got == {1: (5, "response", None), 3: (5, "revisit", 1), 2: (0, "response", None), 5: (0, "revisit", 2),
                   7: (300_000, "response", None)}


def test_payload_digests_and_odd_pages(spark):
    texts = ["<p>é\n", "", None, "long " * 60_000, "<p>é\n"]
    pages = spark.createDataFrame([(i, "u", t, "x") for i, t in enumerate(texts)],
                                  "page_id long, url string, html string, payload_digest string")

    def read(rows):
        archives = warc_archives.write_archives(rows, fresh_path(spark, "warc-test"))
        return warc_archives.read_records(warc_archives.archive_index(archives)).collect()

    assert {r.page_id: r.payload_digest for r in read(pages)} == {
        i: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode() for i, t in enumerate(texts)}
    assert read(pages.limit(0)) == []


def test_zip64_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)  # writes 64-bit records for small files
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for i in range(5):
            package.writestr(f"m{i}", bytes([i]) * 100)
        package.comment = b"a comment"
    data = buffer.getvalue()
    read = lambda offset, length: data[offset:offset + length]
    members = warc_archives.zip_members(read, len(data))
    assert [read(warc_archives.stored_at(read, m), m.size) for m in members.values()] == [bytes([i]) * 100 for i in range(5)]


def test_main_text_of_a_page():
    article = "<h1>A &amp; B</h1><p>First <b>long</b> paragraph,\n with a <a href=x>link</a>.<p>Second<br>one &lt;here&gt;."
    page = (f"<html><head><title>t</title><script>'<p>no'</script></head><body><header>Site</header><nav><a>m</a></nav>"
            f"<div class='cookie-notice'>Cookies</div><div class=content>{article}</div><aside>More</aside>"
            f"<form>Mail</form><section id=comments><p>{'Nice article. ' * 40}</section><footer>c</footer>")
    assert html_text.main_text(page) == "A & B\nFirst long paragraph, with a link.\nSecond one <here>."
    assert [html_text.main_text(t) for t in (None, "", "<p></p>", "plain")] == ["", "", "", "plain"]
    assert html_text.main_text("<div>" * 20_000 + "deep") == "deep"


def test_main_text_in_sections_without_an_article():
    first, second = (f"<p>{word * 80}" * 6 for word in ("abcd ", "efg "))
    links = "<ul>" + "<li><a href=x>another page of this site</a>" * 15 + "</ul>"
    for link in ("", "<a href=x>source</a>"):
        page = f"<body><div><section>{first}</section><section>{second}{link}</section></div><div>{links}</div>"
        text = html_text.main_text(page)
        assert text.count("abcd") == text.count("efg") == 480 and "another page" not in text


def test_main_text_inside_wrappers_named_like_furniture():
    text, other = "A paragraph of the article. " * 20, "Reader comment. " * 60
    for start, end in (("<div class='page has-sidebar'>", "</div>"), ("<div class=no-sidebar>", "</div>"),
                       ("<form action=x>", "</form>"), ("<div class=widget>", "</div>")):
        for tag in ("article", "div"):
            page = f"<body><nav>Menu</nav>{start}<{tag}><p>{text}</{tag}>{end}<footer>Contact</footer>"
            assert html_text.main_text(page) == text.strip(), (start, tag)
    for name in ("comments", "comment-list", "widget-2 site-footer", "ad-slot"):
        page = f"<body><div><p>{text}</div><div class='{name}'><p>{other}</div>"
        assert html_text.main_text(page) == text.strip(), name
    teaser = f"<div class=related><article><p>{other}</article></div>"
    assert html_text.main_text(f"<body><article><p>{text}</article>{teaser}") == text.strip()


def test_chapters_named_like_furniture_stay_in_the_article():
    text = "A paragraph of the article. " * 20
    page = (f"<article><h2 id=search>Search</h2><p>{text}<h2 class=related>Related</h2><section id=social><p>{text}"
            f"</section><section id=comments><p>Nice. </section></article>")
    assert html_text.main_text(page) == f"Search\n{text.strip()}\nRelated\n{text.strip()}"


def test_headline_stays_and_link_lists_go():
    text, links = "A paragraph of the article. " * 20, "<ul>" + "<li><a href=x>another page here</a> </li>" * 12 + "</ul>"
    body = f"<div><p>{text}<p>{text}</div>"
    page = f"<body><div>{links}</div><div><h1>Headline</h1><p>Lead.</p>{body}</div><div>{links}</div>"
    assert html_text.main_text(page) == f"Headline\nLead.\n{text.strip()}\n{text.strip()}"
    short = f"<body><div><div><p>A short article, of two</p><p>paragraphs only.</p></div><div>{links}{links}</div></div>"
    assert html_text.main_text(short) == "A short article, of two\nparagraphs only."


def test_tokenizer_folder_is_set():
    assert os.path.exists(token_files.default_tokenizer())
