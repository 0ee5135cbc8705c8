"""Algorithm parameters for the jobs. Cluster sizing settings are in `shelfrank.session`."""

from dataclasses import dataclass, field

# Cosines and summed scores are compared at these precisions, so that non-deterministic
# floating-point summation order never affects a rank.
COSINE_DECIMALS = 9
SCORE_DECIMALS = 6


def require_at_least(minimum: int, **values: int) -> None:
    """Raise ValueError if any of the named values is below `minimum`."""
    for name, value in values.items():
        if value < minimum:
            raise ValueError(f"{name} must be at least {minimum}, got {value}")


def require_positive(**values: float) -> None:
    """Raise ValueError if any of the named values is not greater than zero."""
    for name, value in values.items():
        if not value > 0:
            raise ValueError(f"{name} must be above 0, got {value}")


def _param_field(default, help_text: str):
    return field(default=default, metadata={"help": help_text})


@dataclass(frozen=True)
class Params:
    """List sizes and thresholds for the recommendation jobs."""

    picks: int = _param_field(10, "goods per user that collaborative filtering picks")
    list_size: int = _param_field(30, "goods per list after title matching")
    neighbours: int = _param_field(500, "neighbours kept per good")
    history: int = _param_field(
        100, "a user's strongest interactions that are used for scoring"
    )
    min_cosine: float = _param_field(
        0.1, "smallest cosine at which two goods are related"
    )
    min_prefs: int = _param_field(
        1, "users with fewer positive interactions are left out"
    )
    max_prefs: int = _param_field(
        1000, "users with more positive interactions are left out"
    )
    min_visits: int = _param_field(1, "goods with fewer interactions are left out")

    def __post_init__(self):
        require_at_least(
            1,
            picks=self.picks,
            list_size=self.list_size,
            neighbours=self.neighbours,
            history=self.history,
            min_prefs=self.min_prefs,
        )
        require_at_least(self.min_prefs, max_prefs=self.max_prefs)
        require_at_least(0, min_visits=self.min_visits)
        require_positive(min_cosine=self.min_cosine)


@dataclass(frozen=True)
class WordModelParams:
    """Skip-gram training hyperparameters. There is no minimum word count, so every word gets a vector."""

    dimensions: int = _param_field(100, "values per word vector")
    window: int = _param_field(5, "words on each side that count as context")
    passes: int = _param_field(1, "passes over the sentences")
    step: float = _param_field(0.025, "starting learning rate")
    max_sentence: int = _param_field(
        1000, "longer sentences are split after this many words"
    )
    blocks: int = _param_field(
        4,
        "fewest blocks that the vocabulary is divided into, and so tasks that train at once",
    )
    shard_words: int = _param_field(
        100_000, "most words that one task trains on before it passes its blocks on"
    )
    seed: int = _param_field(7, "seed of the random start and of sampling")

    def __post_init__(self):
        require_at_least(
            1,
            dimensions=self.dimensions,
            window=self.window,
            passes=self.passes,
            max_sentence=self.max_sentence,
            blocks=self.blocks,
            shard_words=self.shard_words,
        )
        require_positive(step=self.step)


DEFAULTS = Params()
TRAINING_DEFAULTS = WordModelParams()
