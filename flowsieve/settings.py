"""Defaults and options for the data preparation and training jobs."""

from dataclasses import dataclass

from flowsieve.schema import FEATURE_HEADERS

SEED = 42
WINDOW_LENGTH = 10
ATTACK_THRESHOLD = 0.5
PLOT_SAMPLE_ROWS = 5000

KEEP_ALL, UNDERSAMPLE, OVERSAMPLE = BALANCE_STRATEGIES = (
    "none",
    "undersample",
    "oversample",
)
STANDARD, MINMAX = SCALERS = ("standard", "minmax")
LINEAR, NETWORK = DETECTORS = ("linear", "network")
PROFILE = "profile"
ATTACKERS = (PROFILE, NETWORK)

# Size limits checked before per-class, per-feature or per-unit model data is collected to the driver.
MAX_CLASSES = 10_000
MAX_MODEL_ROWS = 10_000


@dataclass(frozen=True)
class WindowShape:
    """A sliding window of ``length`` consecutive rows that advances by ``stride`` rows."""

    length: int = WINDOW_LENGTH
    stride: int = 1

    def __post_init__(self) -> None:
        if self.length < 1 or self.stride < 1:
            raise ValueError("Window length and stride must be at least 1.")

    def count(self, row_count: int) -> int:
        """Return the number of complete windows in ``row_count`` rows."""
        return max(0, (row_count - self.length) // self.stride + 1)


@dataclass(frozen=True)
class PrepareOptions:
    """Options for preparing a training set from capture files.

    ``validation_size`` is a fraction of the rows remaining after the test split. With ``fit_on_train``, feature
    selection and scaling are fitted on the train split only. If ``feature_headers`` is empty, every numeric
    column is used as a feature.
    """

    seed: int = SEED
    test_size: float = 0.20
    validation_size: float = 0.25
    balance: str = UNDERSAMPLE
    variance_threshold: float = 0.0
    scaler: str = STANDARD
    fit_on_train: bool = False
    window: WindowShape = WindowShape()
    feature_headers: tuple[str, ...] = FEATURE_HEADERS

    def __post_init__(self) -> None:
        if not (0 <= self.test_size <= 1 and 0 <= self.validation_size <= 1):
            raise ValueError("The test and validation sizes must lie from 0 to 1.")
        _check_choice(self.balance, BALANCE_STRATEGIES)
        _check_choice(self.scaler, SCALERS)


@dataclass(frozen=True)
class TrainOptions:
    """Hyperparameters for training the detectors and the attacker.

    ``linear`` detectors are cheaper to train and run than ``network`` ones, but produce far more false positives.
    The ``profile`` attacker needs one pass over the data. The ``network`` attacker needs ``attacker_epochs`` more
    and generates each sample from a noise vector of length ``noise_size``.

    The detectors' learning rate decays from ``learning_rate`` to 0; if unset, each detector type uses its own
    initial rate. ``synthetic_ratio`` is the number of synthetic attacks per real attack. Each epoch averages the
    models trained by ``shards`` tasks; if unset, the shard count scales with the row count.
    """

    seed: int = SEED
    detector: str = NETWORK
    epochs: int = 18
    batch_size: int = 64
    shards: int | None = None
    learning_rate: float | None = None
    attacker: str = PROFILE
    attacker_epochs: int = 40
    attacker_learning_rate: float = 0.0002
    noise_size: int = 32
    feedback_rounds: int = 2
    synthetic_ratio: float = 0.75
    window: WindowShape = WindowShape()

    def __post_init__(self) -> None:
        if (
            min(
                self.epochs,
                self.attacker_epochs,
                self.feedback_rounds,
                self.batch_size,
                self.noise_size,
            )
            < 1
        ):
            raise ValueError(
                "Epochs, feedback rounds, batch size and noise size must be at least 1."
            )
        if self.shards is not None and self.shards < 1:
            raise ValueError("Training needs at least one shard.")
        _check_choice(self.detector, DETECTORS)
        _check_choice(self.attacker, ATTACKERS)


def _check_choice(value: str, choices: tuple[str, ...]) -> None:
    if value not in choices:
        raise ValueError(
            f"Unknown option {value!r}; choose one of {', '.join(choices)}."
        )
