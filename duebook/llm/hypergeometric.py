"""Hypergeometric sampling as column expressions. Randomness comes from hashing a seed, so retries are deterministic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcomes more than _MAX_STDDEVS * (stddev + 1) from the mean have probabilities below double precision.
_MAX_STDDEVS = 10


def _hash_to_uniform(*cols: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes among ``draws`` items drawn from ``population`` without replacement.

    Uses single-pass weighted reservoir sampling over the outcomes. Each outcome's weight is derived from the previous
    one, and the outcome replaces the current choice with probability equal to its share of the cumulative weight.
    """
    p = F.coalesce(F.try_divide(successes, population), F.lit(0.0))
    mean = draws * p
    margin = _MAX_STDDEVS * (
        F.sqrt(mean * (1 - p) * (population - draws) / F.greatest(population, F.lit(1)))
        + 1
    )
    lower_bound = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - margin)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + margin))

    def make_state(weight: Column, total: Column, choice: Column) -> Column:
        return F.struct(
            weight.alias("weight"), total.alias("total"), choice.alias("choice")
        )

    def update_state(acc: Column, outcome: Column) -> Column:
        total = acc.total + acc.weight
        k = outcome.cast("double")
        pmf_ratio = (
            (successes - k)
            * (draws - k)
            / ((k + 1) * (population - successes - draws + k + 1))
        )
        choice = F.when(
            _hash_to_uniform(seed, outcome) * total < acc.weight, outcome
        ).otherwise(acc.choice)
        return make_state(acc.weight * pmf_ratio, total, choice)

    initial_state = make_state(F.lit(1.0), F.lit(0.0), lower_bound)
    return F.aggregate(
        F.sequence(lower_bound, upper_bound),
        initial_state,
        update_state,
        lambda acc: acc.choice,
    )


def sample_multivariate_hypergeometric(
    counts: Column, draws: Column, seed: Column
) -> Column:
    """Sample per-category counts for ``draws`` items drawn without replacement from ``counts``, an array of longs."""

    def make_state(
        population: Column, remaining_draws: Column, samples: Column
    ) -> Column:
        return F.struct(
            population.alias("population"),
            remaining_draws.alias("wanted"),
            samples.alias("taken"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        def update_state(_: Column, n_drawn: Column) -> Column:
            return make_state(
                acc.population - count,
                acc.wanted - n_drawn,
                F.concat(acc.taken, F.array(n_drawn)),
            )

        sample = sample_hypergeometric(
            acc.population, count, acc.wanted, F.xxhash64(seed, F.size(acc.taken))
        )
        # Aggregating over a one-element array binds the sample to a lambda variable, so it is evaluated only once.
        return F.aggregate(F.array(sample), acc, update_state)

    population = F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )
    initial_state = make_state(
        population, draws.cast("long"), F.array().cast("array<long>")
    )
    return F.aggregate(counts, initial_state, sample_category, lambda acc: acc.taken)
