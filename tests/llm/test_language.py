"""Code lengths of the byte models against a plain version, and related languages in scripts beyond ASCII."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tradeflow.llm.language import ORDER, fit_language_model, identify_language


def folded(text: str) -> bytes:
    return bytes(x if x > 127 or chr(x).isalpha() else 32 for x in text.encode().lower())


class Plain:
    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for text in texts:
            data = b" " * ORDER + folded(text)
            for i in range(ORDER, len(data)):
                for k in range(ORDER + 1):
                    self.after[data[i - k:i]][data[i]] += 1

    def probabilities(self, context):
        """Of all 256 bytes after a context."""
        shorter = self.probabilities(context[1:]) if context else [1 / 256] * 256
        seen = self.after.get(context)
        if not seen:
            return shorter
        total = sum(seen.values()) + len(seen)
        left = 1 - sum(shorter[x] for x in seen)
        return [seen[x] / total if x in seen else len(seen) / total * shorter[x] / left for x in range(256)]

    def bits(self, text):
        data = b" " * ORDER + folded(text)
        return sum(-math.log2(self.probabilities(data[i - ORDER:i])[data[i]]) for i in range(ORDER, len(data)))


def test_code_lengths(spark):
    draw = random.Random(6)
    texts = ["".join(draw.choices("aAb cé日. ї", k=60)) for _ in range(20)]
    model = fit_language_model(spark.createDataFrame([(x, "xx") for x in texts] + [("zz", "yy"), ("", "zz")], "text string, lang string"))
    plain = [Plain(texts), Plain(["zz"]), Plain([""])]
    assert sum(plain[0].probabilities(b" a ")) == pytest.approx(1)
    asked = ["", "a", "b cé", "日日", "unseen words", texts[3], "zz zz"]
    assert np.allclose(model.lengths(pa.array(asked, pa.large_binary())), [[m.bits(x) for m in plain] for x in asked], rtol=1e-5)


# Made-up sentences from common words of closely related languages.
WORDS = {
    "ru": "и в не на что он с как это она они по но из у за так же от был мы когда только уже для вот если быть или ещё его мне чтобы",
    "uk": "і в не на що він з як це вона вони по але із у за так же від був ми коли тільки вже для ось якщо бути або ще його мені щоб",
    "bg": "и в не на че той с как това тя те по но от у за така също беше ние когато само вече за ето ако да или още него ми",
    "en": "and in not on that he with as this she they by but from at for so same was we when only already here if be or more his me",
    "de": "und in nicht auf dass er mit wie dies sie von aber aus bei für so gleich war wir wenn nur schon hier ob sein oder noch mir",
}


def test_related_languages_in_another_script(spark):
    draw = random.Random(7)
    texts = [(" ".join(draw.choices(words.split(), k=8)), language) for language, words in WORDS.items() for _ in range(300)]
    draw.shuffle(texts)
    rows = spark.createDataFrame(texts, "text string, lang string")
    model = fit_language_model(spark.createDataFrame(texts[:900], "text string, lang string"))
    right = rows.select((identify_language(spark, model, "text")["language"] == F.col("lang")).cast("double").alias("x"))
    assert right.agg(F.avg("x")).first()[0] > 0.98
