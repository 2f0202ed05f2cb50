"""All stages of the corpus pipeline, one after another, on documents with NULLs, copies, leaks and secrets made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_what_is_clean(spark, tmp_path):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))
    item, base = prose(20), prose(120)
    texts = {1: base, 2: base, 3: base + " more", 4: prose(40) + " " + item + " " + prose(40), 5: prose(50) + " password=Zx81kQm29LpT7 " + prose(9),
             6: prose(60), 7: None, 8: "", 9: prose(30_000)}
    rows = [(i, t, "en", None, len(t or "")) for i, t in texts.items()]
    rows += [(100 + i, f"{prose(20)} you are a worthless idiot {prose(20)}" if i % 2 else prose(40), "en", None, 0) for i in range(60)]
    save = lambda data, schema, name: spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    save([*rows, rows[5]], "doc_id long, text string, lang string, source string, n_chars long", "documents")
    save([(100 + i, 1, i % 2) for i in range(40)], "doc_id long, quality int, toxic int", "labels")
    save([(1, item)], "item_id long, text string", "benchmark")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {1, 5, 6, 8, 9} <= kept.keys() and kept.keys().isdisjoint({2, 3, 4})
    assert {100 + i for i in range(0, 60, 2)} <= kept.keys() and kept.keys().isdisjoint(100 + i for i in range(1, 60, 2))
    from memberlens.llm import pieces
    from memberlens.llm.queries import tokenizer_file

    import numpy as np
    assert "Zx81kQm29LpT7" not in pieces.coder_at(tokenizer_file("piece_bpe_32k.model")).decode(np.array(kept[5].piece_ids))
