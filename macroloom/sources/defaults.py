"""Default real-world country codes and currency changes, used when none are supplied."""

from pyspark.sql import DataFrame, SparkSession

REDENOMINATION = "redenomination"
EURO = "euro"

# Redenominations by country: the first year of the new currency, and old units per new unit.
REDENOMINATIONS = {
    "AFG": {2002: 1_000},
    "AGO": {1995: 1_000, 1999: 1_000_000},
    "ARG": {1970: 100, 1983: 10_000, 1985: 1_000, 1992: 10_000},
    "AZE": {2006: 5_000},
    "BGR": {1999: 1_000},
    "BLR": {2000: 1_000, 2016: 10_000},
    "BOL": {1987: 1_000_000},
    "BRA": {1967: 1_000, 1986: 1_000, 1989: 1_000, 1993: 1_000, 1994: 2_750},
    "CHL": {1975: 1_000},
    "COD": {1993: 3_000_000, 1998: 100_000},
    "GEO": {1995: 1_000_000},
    "GHA": {2007: 10_000},
    "ISL": {1981: 100},
    "ISR": {1980: 10, 1986: 1_000},
    "MEX": {1993: 1_000},
    "MOZ": {2006: 1_000},
    "MRT": {2018: 10},
    "PER": {1985: 1_000, 1991: 1_000_000},
    "POL": {1995: 10_000},
    "ROU": {2005: 10_000},
    "RUS": {1998: 1_000},
    "SDN": {2007: 100},
    "STP": {2018: 1_000},
    "SUR": {2004: 1_000},
    "TJK": {2000: 1_000},
    "TKM": {2009: 5_000},
    "TUR": {2005: 1_000_000},
    "UKR": {1996: 100_000},
    "URY": {1975: 1_000, 1993: 1_000},
    "VEN": {2008: 1_000, 2018: 100_000},
    "VNM": {1985: 10},
    "ZMB": {2013: 1_000},
    "ZWE": {2006: 1_000, 2008: 10_000_000_000, 2009: 1_000_000_000_000},
}

# Eurozone members in order of entry: adoption year and fixed conversion rate (old units per euro).
EURO_MEMBERS = {
    "AUT": (1999, 13.7603),
    "BEL": (1999, 40.3399),
    "DEU": (1999, 1.95583),
    "ESP": (1999, 166.386),
    "FIN": (1999, 5.94573),
    "FRA": (1999, 6.55957),
    "IRL": (1999, 0.787564),
    "ITA": (1999, 1936.27),
    "LUX": (1999, 40.3399),
    "NLD": (1999, 2.20371),
    "PRT": (1999, 200.482),
    "GRC": (2001, 340.750),
    "SVN": (2007, 239.640),
    "CYP": (2008, 0.585274),
    "MLT": (2008, 0.429300),
    "SVK": (2009, 30.1260),
    "EST": (2011, 15.6466),
    "LVA": (2014, 0.702804),
    "LTU": (2015, 3.45280),
    "HRV": (2023, 7.53450),
}


def changes(spark: SparkSession) -> DataFrame:
    """Return ``country_code``, ``kind``, ``year`` and ``factor`` per default currency change."""
    rows = [
        (code, REDENOMINATION, year, float(factor))
        for code, events in REDENOMINATIONS.items()
        for year, factor in events.items()
    ]
    rows += [(code, EURO, *adoption) for code, adoption in EURO_MEMBERS.items()]
    schema = "country_code string, kind string, year int, factor double"
    return spark.createDataFrame(rows, schema)


def countries(spark: SparkSession) -> DataFrame:
    """Return ``iso3``, ``iso2``, ``m49`` and the English ``name`` of each ISO 3166 country.

    Uses the locale data that ships with Java and Spark, so there is no list to maintain.
    """
    locale_cls = spark._jvm.java.util.Locale
    region_cls = spark._jvm.com.ibm.icu.util.Region

    def build_country_row(iso2: str) -> tuple[str, str, str, str]:
        locale = locale_cls("", iso2)
        m49 = region_cls.getInstance(iso2).getNumericCode()
        return (
            locale.getISO3Country(),
            iso2,
            f"{m49:03d}",
            locale.getDisplayCountry(locale_cls.US),
        )

    rows = [build_country_row(iso2) for iso2 in locale_cls.getISOCountries()]
    return spark.createDataFrame(
        rows, "iso3 string, iso2 string, m49 string, name string"
    )
