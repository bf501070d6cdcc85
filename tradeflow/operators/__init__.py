"""Series operators that know nothing about trades: tiers, ordered sums, statistics, alignment."""
