from __future__ import annotations

import random

from touchline.llm import repeats
from touchline.llm.tables import Workspace


def test_common_phrases_alone_do_not_expand_passages(spark, monkeypatch):
    # Made-up texts: stock phrases of ten words in random order, and one passage that two texts share.
    draw = random.Random(3)
    phrases = [" ".join(f"w{p}x{i}" for i in range(10)) for p in range(200)]
    texts = [" ".join(draw.choice(phrases) for _ in range(20)) for _ in range(60)]
    shared = " ".join(f"s{i}" for i in range(40))
    texts[0], texts[1] = f"{texts[0]} {shared}", f"{shared} {texts[1]}"
    sizes = {}
    keep = Workspace.keep

    def counted(self, df, name):
        kept = keep(self, df, name)
        sizes[name] = kept.count()
        return kept
    monkeypatch.setattr(Workspace, "keep", counted)
    rows = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    removed = {r.doc_id: r.n_removed for r in rows}
    assert removed[0] >= 40 and removed[1] >= 40
    assert sizes["edges"] < sizes["paths"] / 4
