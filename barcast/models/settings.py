"""Settings for a full training run."""

from dataclasses import dataclass

from barcast.models.boosting import BoostingSettings
from barcast.models.forest import ForestSettings
from barcast.models.network_training import NetworkSettings


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for all three models. With `scale_forest`, the forest trains on features min-max scaled to [0, 1]."""

    forest: ForestSettings = ForestSettings()
    boosted: BoostingSettings = BoostingSettings()
    network: NetworkSettings = NetworkSettings()
    scale_forest: bool = False
