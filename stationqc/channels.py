"""Station measurement channels and the channel groups used by jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Logger column names for the weather and soil channels, in the column order of the published product.
_MET_NAMES = (
    "RH_10ft",
    "RH_20ft",
    "BP_kPa_Avg",
    "AirTC_20ft_Avg",
    "AirTC_10ft_Avg",
    "WSms_20ft_Avg",
    "WSms_10ft_Avg",
    "WindDir_10ft_SD1_WVT",
    "WindDir_20ft_SD1_WVT",
    "SUp_Avg",
    "SDn_Avg",
    "LUpCo_Avg",
    "LDnCo_Avg",
    "SM_5cm_Avg",
    "SM_20cm_Avg",
    "SM_50cm_Avg",
    "TC_5cm_Avg",
    "TC_20cm_Avg",
    "TC_50cm_Avg",
)
# Logger column names for ultrasonic distance, infrared temperature and longwave statistics.
_OTHER_NAMES = (
    "TCDT",
    "TCDT_Avg",
    "TCDT_Max",
    "TCDT_Min",
    "TCDT_Std",
    "IRsensor_nadir1_C_Avg",
    "LDnCo",
    "LDnCo_Max",
    "LDnCo_Std",
    "LDnCo_Min",
)

LOGGER_NAMES = {name.lower(): name for name in (*_MET_NAMES, *_OTHER_NAMES)}
CHANNELS = tuple(LOGGER_NAMES)
MET_CHANNELS = tuple(name.lower() for name in _MET_NAMES)

AIR = "airtc_10ft_avg"
HUMIDITY = "rh_10ft"
PRESSURE = "bp_kpa_avg"
WIND_SPEED = "wsms_10ft_avg"
WIND_DIRECTION = "winddir_10ft_sd1_wvt"
SHORTWAVE_IN = "sup_avg"
SHORTWAVE_OUT = "sdn_avg"
LONGWAVE_IN = "lupco_avg"
LONGWAVE_OUT = "ldnco_avg"
SOIL_MOISTURE = "sm_5cm_avg"
SOIL_TEMPERATURE = "tc_5cm_avg"
SNOW_DISTANCE = "tcdt_avg"
SNOW_DISTANCE_STD = "tcdt_std"
INFRARED = "irsensor_nadir1_c_avg"

DIRECTION_CHANNELS = (WIND_DIRECTION, "winddir_20ft_sd1_wvt")
LINEAR_CHANNELS = tuple(name for name in MET_CHANNELS if name not in DIRECTION_CHANNELS)
LONGWAVE_CHANNELS = ("ldnco", LONGWAVE_OUT, "ldnco_max", "ldnco_std", "ldnco_min")
SNOW_CHANNELS = (SNOW_DISTANCE, SNOW_DISTANCE_STD, AIR, INFRARED)


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


def require_columns(
    df: DataFrame, required: Iterable[str], input_name: str = "input"
) -> None:
    """Fail fast if ``df`` is missing required columns, listing all of them in the error."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in dict.fromkeys(required) if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"Columns missing from the {input_name}: {', '.join(missing)}"
        )


def select_channels(
    records: DataFrame, channels: Iterable[str], keep: Iterable[str] = ()
) -> DataFrame:
    """Select the station, timestamp, ``keep`` and ``channels`` columns, all of which must exist."""
    columns = list(dict.fromkeys(["station", "ts", *keep, *channels]))
    require_columns(records, columns, "station records")
    return records.select(columns)
