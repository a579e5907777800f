"""Gap-filling cuts against plain string slicing."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from staffline.llm.fill_in_middle import BLOCK, Plan, UnitIndex, fill_in_middle, restored


def sliced(number, text):
    digest = hashlib.sha256(f"1:{number}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    text = text or ""
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    low, high = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return len(text), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_slicing_and_restores_the_text(spark, documents):
    rnd = random.Random(5)
    texts = ["".join(rnd.choices("ab é漢😀\n<PSM>\0", k=rnd.choice([0, 1, 2, 30, 3000]))) for _ in range(150)]
    rows = list(enumerate([None, "", "x", "<P>", "a<M>b", "<<", "S>" * 9, "é" * 400_000, *texts])) + [(8, "again"), (None, "no id")]
    cut = fill_in_middle(documents(rows, "output string, n long").repartition(4))
    found = cut.withColumn("text", restored(F.col("output"), F.col("form"))).collect()
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert sorted(map(repr, ((r["doc_id"], r["text"], tuple(r)[1:6]) for r in found))) == sorted(
        map(repr, ((i, t or "", sliced(i, t)) for i, t in rows)))


def test_empty_table(documents):
    assert fill_in_middle(documents([])).count() == 0


@pytest.mark.parametrize("unit, pattern", [("character", r"(?s)."), ("word", r"\S+\s*|\s+"), ("line", r"[^\n]+\n*|\n+")])
def test_index_finds_every_unit(unit, pattern):
    rnd = random.Random(6)
    for size in (0, 1, 50, BLOCK, 5 * BLOCK + 1):
        text = "".join(rnd.choices("abé漢 \n", k=size))
        index = UnitIndex(text.encode(), unit)
        starts = [m.start() for m in re.finditer(pattern, text)]
        assert index.units == len(starts)
        for number in {0, len(starts) // 2, len(starts), *rnd.choices(range(len(starts) + 1), k=50)}:
            at = starts[number] if number < len(starts) else len(text)
            assert index.place(number) == (len(text[:at].encode()), at)


def test_other_units_and_marks(documents):
    plan = Plan(unit="word", cut_percent=100, spm_percent=0, prefix="[1]", suffix="[2]", middle="[3]")
    row = fill_in_middle(documents([(3, "one two three <P>")]), plan=plan).first()
    assert row["form"] == "psm" and row["n"] == 4 and re.split(r"\[.\]", row["output"])[0] in ("", "one ", "one two ", "one two three ", "one two three <P>")
