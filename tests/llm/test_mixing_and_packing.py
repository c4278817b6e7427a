"""Source mixing keeps targets at every slot; packing round-trips tokens and leaves no gaps."""

import os
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from brewlake.llm import sequence_packing as packing
from brewlake.llm import source_mixing as mixing


def test_every_slot_is_within_one_block_of_the_target():
    for given in ({"a": 500, "b": 300, "c": 150, "d": 49, "e": 1}, {"a": 1, "b": 1, "c": 1}, {"a": 7}):
        slots = sum(given.values())
        taken = mixing.schedule(given, given)
        assert sorted(s for own in taken.values() for s in own) == list(range(slots))
        for source, own in taken.items():
            done = np.cumsum(np.isin(np.arange(slots), own))
            assert np.abs(done - np.arange(1, slots + 1) * given[source] / slots).max() < 1


def test_long_schedules_keep_the_exact_weights():
    for weights in ({"a": 1, "b": 1, "c": 1}, {"a": 2**0.5, "b": 1, "rare": 1e-4}):
        total, slots = sum(weights.values()), 30_000
        taken = mixing.schedule({s: int(w / total * slots) + 1 for s, w in weights.items()}, weights)
        end = min(own[-1] for s, own in taken.items() if s != "rare")
        for source, own in taken.items():
            done = np.cumsum(np.isin(np.arange(end), own))
            assert np.abs(done - np.arange(1, end + 1) * weights[source] / total).max() < 1 + 1e-6


def test_mixing_places_every_document_once(spark):
    rng = random.Random(2)
    rows = [(i, "x" * rng.randrange(30), rng.choice(["big"] * 6 + ["small", None]), i) for i in range(3000)] + [(7, None, "big", 0)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot long")
    placed = mixing.mixed(docs, {"big": 3, "small": 2, "": 1}, block_chars=100).collect()
    assert sorted(r.doc_id for r in placed) == sorted(r[0] for r in rows)
    slots = {}
    for r in placed:
        slots.setdefault(r._slot, set()).add((r.source, r._block))
    assert all(len(s) == 1 for s in slots.values())
    both = [next(iter(slots[s]))[0] for s in sorted(slots) if s < 150]
    for source, share in (("big", 1 / 2), ("small", 1 / 3), (None, 1 / 6)):
        done = np.cumsum([s == source for s in both])
        assert np.abs(done - np.arange(1, len(both) + 1) * share).max() < 2
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns and out.count() == len(rows)
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mixing.mixed(docs, {"big": 1})


def test_configurations_use_every_length_exactly():
    rng = random.Random(4)
    for size, n in ((16, 50), (64, 500), (64, 1), (1024, 3000)):
        histogram = {}
        for _ in range(n):
            length = rng.randrange(1, size + 1)
            histogram[length] = histogram.get(length, 0) + 1
        chosen = packing.configurations(histogram, size)
        used = {}
        for times, config in chosen:
            assert times > 0 and sum(k * v for k, v in config.items()) <= size
            for length, copies in config.items():
                used[length] = used.get(length, 0) + times * copies
        assert used == histogram
        least = -(-sum(k * v for k, v in histogram.items()) // size)
        assert sum(times for times, _ in chosen) <= 1.05 * least + 2
    assert packing.configurations({}) == []


def test_configurations_come_close_to_the_optimum():
    """Lengths cut from full sequences, so the fewest sequences that can hold them are known."""
    assert sum(times for times, _ in packing.configurations({256: 4000, 768: 4000})) == 4000
    rng, histogram = random.Random(1), {}
    for _ in range(5):
        cuts = sorted(rng.sample(range(1, 1024), rng.choice([1, 2, 2, 3])))
        for a, b in zip([0, *cuts], [*cuts, 1024]):
            histogram[b - a] = histogram.get(b - a, 0) + 1000
    assert sum(times for times, _ in packing.configurations(histogram)) <= 1.002 * 5000


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", None, " ", "a  b", "it's a\n b \n\n c", "one two three ", "été 12,5 <|endoftext|> x", "word " * 900,
             "x" * 5000, "Le chat, l'homme's 'tis\t tab", " lead", "a 　 b", "many words here " * 3000,
             "<|endoftext|>", "a<|endoftext|><|endoftext|> b", " " * 5000 + "x", "a" + "\n" * 3001 + "<|endoftext|>" + "\t " * 900, "b" + " \n" * 2000 + "!", "\x1c" * 1500]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 2)], "doc_id long, text string, length int")
    rows = packing.packed(docs).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    for i, text in enumerate(texts):
        ids = np.array(reference.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i})
        assert [p for p, *_ in own] == list(range(len(own))) and sum(r[2] for r in own) == len(ids)
        assert all(length == 1024 for _, _, length, _ in own[1:])
        assert all(zlib.crc32(ids[a:a + n].tobytes()) == crc for _, a, n, crc in own)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024
    assert packing.packed(docs.limit(0)).count() == 0


def test_very_long_white_space():
    encode = packing.encoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    assert len(encode(" " * 5_000_000 + "x")) == 5_000_000 and len(encode("\n" * 5_000_000)) == 2_500_000


def test_sources_keep_their_shares_along_the_sequences(spark, tmp_path):
    """Made-up documents: those of one source are longer and have higher ids than those of the other."""
    rng = random.Random(6)
    rows = [(i, "word " * rng.randrange(100, 500), "a") for i in range(1500)] + [(5000 + i, "word " * rng.randrange(300, 900), "b") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixing.mixed(docs, {"a": 1, "b": 2}, block_chars=5000).orderBy("_slot", "_offset").select(docs.columns).write.parquet(str(tmp_path / "mixed"))
    found = corpus_pipeline.packing(spark, spark.read.parquet(str(tmp_path / "mixed")), "").toPandas()
    assert sorted(found.sequence_id.unique()) == list(range(found.sequence_id.nunique()))
    part = found.sequence_id * 10 // (found.sequence_id.max() + 1)
    tokens = found.assign(b=found.length * (found.doc_id >= 5000)).groupby(part)[["b", "length"]].sum()
    shares = (tokens.b / tokens.length)[:7]
    assert (abs(shares - 2 / 3) < 0.08).all(), shares
