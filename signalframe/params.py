"""Parameters of the gait feature build, with the study's defaults."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class GaitParams:
    # turn detection on the rotation-rate y axis
    rotation_cutoff_hz: float = 2.0
    rotation_filter_order: int = 2
    rotation_auc_x_t_limit: float = 2.0
    rotation_axis: str = "y"
    # heel-strike detection on acceleration
    gait_cutoff_hz: float = 5.0
    gait_filter_order: int = 4
    gait_delta: float = 0.5
    variance_cutoff: float = 1e-4
    # windows: 512 rows, next window starts int(512 * 0.2) = 102 rows later
    window_size: int = 512
    step_fraction: float = 0.2
    # band edges in Hz for the freeze index
    loco_band: tuple[float, float] = (0.5, 3.0)
    freeze_band: tuple[float, float] = (3.0, 8.0)
    sampling_hz: float = 100.0
    # series longer than this many seconds are rejected
    max_duration_s: float = 30.0
    # labelling thresholds
    loco_threshold: float = 0.02
    energy_threshold: float = 6.0
    min_rest_window_s: float = 5.0
    # speed of gait: number of wavelet levels
    wavelet_levels: int = 6
    sensors: tuple[str, str] = field(default=("userAcceleration", "rotationRate"))

    @property
    def step_rows(self) -> int:
        return int(self.window_size * self.step_fraction)

    @property
    def min_chunk_rows(self) -> float:
        return 0.5 * self.sampling_hz

    @property
    def grid_step_ns(self) -> int:
        return int(round(round(1.0 / self.sampling_hz, 6) * 1e9))


ACCEL = "userAcceleration"
GYRO = "rotationRate"
AXES = ("x", "y", "z", "AA")

# the twelve per-axis window measures, in output order
AXIS_FEATURES = (
    "energy_freeze_index",
    "loco_freeze_index",
    "avg_step_duration",
    "sd_step_duration",
    "cadence",
    "avg_number_of_strides",
    "avg_stride_duration",
    "sd_stride_duration",
    "speed_of_gait",
    "step_regularity",
    "stride_regularity",
    "symmetry",
)


def feature_columns() -> list[str]:
    return [f"{axis}_{name}" for axis in AXES for name in AXIS_FEATURES]
