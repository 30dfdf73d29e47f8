"""The whole chain from documents to token files, on small made-up tables."""

from __future__ import annotations

import random
import tempfile

from tokenizers import Tokenizer

import corpus_pipeline
from shoplens.llm import token_files
from tests.llm.conftest import SCHEMA, words


def test_each_stage_works_on_what_the_last_one_kept(spark, monkeypatch):
    rng = random.Random(21)
    exam, copied = words(rng, 30), words(rng, 90)
    texts = {i: words(rng, 60) for i in range(40)}
    texts |= {40: copied, 41: copied, 42: copied, 43: words(rng, 40) + " " + exam + " " + words(rng, 9), 44: None, 45: "12 34"}
    rows = [(i, t, "en", f"s{i % 2}", None, "x", "y") for i, t in texts.items()]
    root = tempfile.mkdtemp(prefix="pipeline-")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, exam)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")

    kept, keep = {}, corpus_pipeline.saved

    def recorded(df, name):
        kept[name] = keep(df, name)
        return kept[name]
    monkeypatch.setattr(corpus_pipeline, "saved", recorded)
    result = corpus_pipeline.run(spark, root).collect()

    ids = {name: sorted(r.doc_id for r in df.select("doc_id").collect()) for name, df in kept.items()}
    assert list(ids) == [name for name, _ in corpus_pipeline.STAGES]
    assert ids["language_id"] == [*range(44)]
    assert ids["simhash_dedup"] == [*range(41), 43]
    assert ids["decontamination"] == [*range(41)]
    assert set(ids["source_mixing"]) <= {*range(41)} and len(ids["source_mixing"]) >= 35
    assert all(df.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
               for name, df in kept.items() if name != "token_files")
    # Each text of the mix, which can be cut where a source meets its budget, is in the files.
    plain = Tokenizer.from_file(token_files.default_tokenizer())
    mixed = [(r.doc_id, len(plain.encode(r.text, add_special_tokens=False).ids) + 1)
             for r in kept["source_mixing"].select("doc_id", "text").collect()]
    places = sorted((r.start, r.n_tokens, r.doc_id) for r in result)
    assert sorted((i, n) for _, n, i in places) == sorted(mixed)
    assert [p[0] for p in places] == [sum(p[1] for p in places[:k]) for k in range(len(places))]
