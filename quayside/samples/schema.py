"""Definitions of the sample tables."""

from quayside.plans.spec import (
    BIGINT,
    DATE,
    DOUBLE,
    FLOAT,
    INT,
    STRING,
    TableSpec,
    required_schema,
)

WEATHER_OBS = TableSpec(
    "weather_obs",
    required_schema(
        station_id=STRING,
        station_name=STRING,
        weather_date=DATE,
        precipitation=FLOAT,
        snow_depth=FLOAT,
        snowfall=INT,
        max_temperature=FLOAT,
        min_temperature=FLOAT,
        average_wind_speed=FLOAT,
    ),
    partition_by="year(weather_date) * 100 + month(weather_date)",
    sort_by=("station_id",),
)

WINE_MEASUREMENTS = (
    "alcohol",
    "malic_acid",
    "ash",
    "alcalinity_of_ash",
    "magnesium",
    "total_phenols",
    "flavanoids",
    "nonflavanoid_phenols",
    "proanthocyanins",
    "color_intensity",
    "hue",
    "od280_od315_of_diluted_wines",
    "proline",
)

WINE_SAMPLES = TableSpec(
    "wine_samples",
    required_schema(
        **{"sample_id": BIGINT, "class": INT},
        **dict.fromkeys(WINE_MEASUREMENTS, DOUBLE)
    ),
    partition_by="class",
    sort_by=("class",),
)

FLOWER_MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")

FLOWER_SAMPLES = TableSpec(
    "flower_samples",
    required_schema(
        sample_id=BIGINT, **dict.fromkeys(FLOWER_MEASUREMENTS, DOUBLE), species=STRING
    ),
    partition_by="species",
    sort_by=("species",),
)
