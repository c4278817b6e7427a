"""Column functions on odd values."""

from pyspark.sql import functions as F

from brewlake.functions import pages, text


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_url_host(spark):
    got = _one(spark, text.url_host("v"), ["HTTP://WWW.A.example/", "https://a.example", "https://b.example:8080/x?y#z",
                                            "ftp://www.", "no-scheme.example", None, "x://host#frag"])
    assert got == ["a.example", "a.example", "b.example", None, None, None, "host"]


def test_digits_and_shapes(spark):
    assert _one(spark, text.digits_only("v"), ["+1 (555) 010-2000", "n/a", None]) == ["15550102000", "", None]
    assert _one(spark, text.code_shape("v"), ["AB1 2CD", "12345-6789", "Ö7ß", None]) == ["AA9 9AA", "99999-9999", "A9A", None]


def test_presence_uses_only_plain_spaces(spark):
    got = _one(spark, text.is_present("v"), ["x", "  ", "", None, "\t", "\u00a0", " y "])
    assert got == [True, False, False, False, True, True, True]


def test_other_outer_space(spark):
    got = _one(spark, text.has_other_outer_space("v"), ["a", " a ", "\ta", "a\n", "a\u00a0", "a\u3000", "a b"])
    assert got == [False, False, True, True, True, True, False]


def test_strip_and_folds(spark):
    assert _one(spark, text.strip_white_space("v"), ["\t a b \u00a0", "x"]) == ["a b", "x"]
    assert _one(spark, text.nfkc_fold("v"), ["  Stra\u00dfe\u00a0 Ale ", "\uff21BC", None]) == ["strasse ale", "abc", None]
    assert _one(spark, text.nfc_fold("v"), ["Cafe\u0301  Bar", "CAF\u00c9 bar"]) == ["caf\u00e9 bar", "caf\u00e9 bar"]


def test_whole_value_rejects_trailing_text(spark):
    # Made-up page bodies: complete, padded, cut off, followed by junk, two values.
    bodies = ['[{"id": "1"}]', ' \n[1, 2]\n ', '[{"id": "1"', '[{"id": "1"}] junk', '[1] [2]', '', '{"a": 1}']
    got = _one(spark, pages.whole_value("v").isNotNull(), bodies)
    assert got == [True, True, False, False, False, False, True]


def test_json_kinds(spark):
    df = spark.createDataFrame([('{"a": 1, "b": "x", "c": null, "d": 1.5, "e": [1], "f": {}, "g": true}',)], "v string")
    v = F.parse_json("v")
    kinds = df.select(*[pages.json_kind(F.try_variant_get(v, f"$.{k}", "variant")).alias(k) for k in "abcdefgh"]).first()
    assert list(kinds) == ["number", "string", "null", "number", "array", "object", "boolean", None]
