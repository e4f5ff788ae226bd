"""Fill-in-the-middle texts against a plain version that cuts with a regular expression."""

from __future__ import annotations

import hashlib
import re

from troupe.llm import fill_in_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made up for the test: white space of all kinds, characters of one to four bytes, markers, and long texts.
TEXTS = [
    None, "", " ", "\n\t ", "a", " a", "a ", "é ü", "\U0001f600 \U0001f601\x0b\x0cx\x1fy\x85z w", "<P> marked", "a <M>", "<P", "> <S",
    "word " * 40_000, "x" * 100_000, *[f"{'ab é ' * (k % 9)}word{k} \n {'ß' * (k % 5)}" for k in range(300)],
]


def expected(doc_id, text, rate=50):
    text, number = text or "", hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, chosen, order = (int(number[8 * k : 8 * k + 8], 16) for k in range(4))
    units = UNIT.findall(text)
    first, last = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:last], units[last:]))
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= rate:
        return len(units), "plain", None, None, text
    if order % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_match_a_plain_version_and_texts_come_back(spark):
    rows = [(i if i != 20 else None, t, "own") for i, t in enumerate(TEXTS)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    for rate in (50, 100):
        made = fill_in_middle.fill_in_middle(docs, transformed_percent=rate)
        assert made.columns == ["doc_id", "text", *fill_in_middle.OUTPUTS]
        found = made.withColumn("back", fill_in_middle.restored_text()).collect()
        assert len(found) == len(rows)
        for r in found:
            assert (r.units, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text, rate)
            assert r.back == (r.text or "")
    assert {r.form for r in found} == {"plain", "spm", "psm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
