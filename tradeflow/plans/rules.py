"""The two rule presets of the tiered CVD.

``AS_WRITTEN`` reproduces the original job: a non-buy side counts 0, only the
lower clamp bound is applied (so ``direction`` is the tick's buy count), and a
tick of volume exactly 10 falls in no tier.  ``SIGNED`` is the conventional
reading: ±1 sides, direction clamped to −1..1, volume 10 in the top tier.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TierRules:
    non_buy: int
    clamp_lower: int | None
    clamp_upper: int | None
    edges: tuple[float, ...] = (1.0, 5.0, 10.0)
    top_inclusive: bool = False


AS_WRITTEN = TierRules(non_buy=0, clamp_lower=-1, clamp_upper=None, top_inclusive=False)
SIGNED = TierRules(non_buy=-1, clamp_lower=-1, clamp_upper=1, top_inclusive=True)
