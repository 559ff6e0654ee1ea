import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tensiolake.llm import pieces


def small_model():
    """A made-up vocabulary with distinct scores, all single bytes and a few overlapping pieces."""
    words = ["a", "b", "c", " ", " a", "ab", "bc", "abc", " ab", "ca", "cab", "bca", "  ", "."]
    scores = np.concatenate([-np.log(np.arange(len(words)) + 1.5), np.zeros(256)])
    return pieces.PieceModel({w: i for i, w in enumerate(words)}, scores, list(range(len(words), len(words) + 256)), " ", frozenset())


def every_segmentation(model, text):
    """(score, ids) of all ways to cut a text, best first."""
    out = [(0.0, ())] if not text else []
    for end in range(1, min(len(text), model.longest) + 1):
        own = model.ids.get(text[:end])
        if own is not None or end == 1:
            cost = float(model.scores[own]) if own is not None else model.unknown
            ids = (own,) if own is not None else tuple(model.bytes_[b] for b in text[0].encode())
            out += [(cost + s, ids + rest) for s, rest in every_segmentation(model, text[end:])]
    return sorted(out, reverse=True)


def test_best_segmentations_equal_those_of_all(n=4):
    model, rng = small_model(), random.Random(3)
    texts = ["".join(rng.choice("aabbcc .é€") for _ in range(rng.randrange(1, 11))) for _ in range(150)]
    encoder = pieces.Encoder(model, n)
    for text, found in zip(texts, encoder.encode(texts), strict=True):
        wanted = every_segmentation(model, " " + text)[:n]
        assert np.allclose([s for s, _ in found], [s for s, _ in wanted], atol=1e-5)
        assert len({tuple(ids.tolist()) for _, ids in found}) == len(found)
        assert found[0][1].tolist() in [list(i) for s, i in wanted if s > wanted[0][0] - 1e-5]
        for score, ids in found:
            assert model.decode(ids.tolist()) == text
            assert any(np.isclose(score, s, atol=1e-5) and tuple(ids.tolist()) == i for s, i in every_segmentation(model, " " + text))


def test_texts_come_back_exactly(spark):
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["Hello world", "  two  blanks ", "a\r\nb\tc\x00", "▁ literal mark", "é ﬁ 漢字 🙂🙂", "", None, " ", "x" * 5000,
             "the same words " * 3000, "Hello world"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, "no id")], "doc_id long, text string")
    found = pieces.encode_texts(docs.withColumn("ids", F.lit("clash")), model, 3).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(texts) + 1 and by_id[None].restored
    assert by_id[6].ids is None and by_id[6].restored is None and by_id[5].ids == []
    assert all(by_id[i].restored and by_id[i].n_pieces == len(by_id[i].ids) for i in range(len(texts)) if i != 6)
    assert by_id[0].ids == by_id[10].ids and len(by_id[0].other_ids) == 2
    assert by_id[0].score >= by_id[0].other_scores[0] >= by_id[0].other_scores[1]
    assert pieces.encode_texts(docs.limit(0), model).count() == 0


def test_units_are_cut_where_no_piece_spans():
    model = small_model()
    text = "ab  ca.b .c"
    assert "".join(re.findall(model.unit, text)) == text
