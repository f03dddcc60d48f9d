"""Synthetic low-cardinality tables with frequent ties, duplicates and invalid values."""

import csv
import io
import json
import random
from itertools import product

from tests.support import (
    code_mapping_row,
    day,
    history,
    observation,
    page,
    record,
    wage_files,
)

CODES = ["AAA", "BBB", "CCC", "DDD", "EEE", "ÅÄÖ", "A1Ø", "Ｚ𝔸𝔸", "𝔸𝔸𝔸", "aaa"]
EDGE_CASE_CODES = [*CODES, *CODES, "", "AA", "AAAA", " AA", "åäö"]
NAMES = [None, "", " ", "Land", "land", "Land ", 'Île, "Grande"', "100% (a.b)"]
INDICATORS = ["cpi", "food_cpi", "monthly_wage", "housing_price_index", "CPI", ""]
YEARS = range(2010, 2020)
VALUES = [0.0, -1.0, 1.0, 1.0, 2.0, 4.0, 4.0, 64.0, 0.125, 3e15]
BAD_TEXT = [None, "", " ", "n/a", "NaN", "1,2", "2019-2020", "\t-0\n", "+7", "1e400"]
M49_CODES = ["1", "01", "'001", ' "2" ', "20", "3", "0", "'000'", "'", "", None, "' 1"]
SEXES = ["SEX_T", "SEX_M", "SEX_F", "SEX_M", "SEX_F", "SEX_T ", None]
CURRENCIES = ["CUR_TYPE_LCU", "CUR_TYPE_LCU", "CUR_TYPE_PPP", None]


class EdgeCaseTables:
    """Seeded generator of edge-case rows, with one method per input table."""

    def __init__(self, seed: int) -> None:
        self.chance = random.Random(seed)
        self.pick = self.chance.choice

    def all(self) -> dict[str, list[dict]]:
        names = [name for name in vars(type(self)) if name[0] != "_" and name != "all"]
        return {name: getattr(self, name)() for name in names}

    def _rows(self, count: int, **choices: list) -> list[dict]:
        return [
            {col: self.pick(values) for col, values in choices.items()}
            for _ in range(count)
        ]

    def _numbered(self, id_column: str, rows: list[dict]) -> list[dict]:
        return [row | {id_column: row_id} for row_id, row in enumerate(rows)]

    def _some(self, items, fraction: float) -> list:
        return [item for item in items if self.chance.random() < fraction]

    def _texts(self, valid_values) -> list:
        return [str(value) for value in valid_values] * 4 + BAD_TEXT

    def observations(self) -> list[dict]:
        return [
            observation(
                code, year, self.pick(VALUES), indicator, country_name=self.pick(NAMES)
            )
            for code, indicator in product(CODES, INDICATORS)
            for year in self._some(YEARS, self.pick([0.1, 0.6, 1]))
        ]

    def fx_rates(self) -> list[dict]:
        return [
            {
                "country_code": code,
                "year": year,
                "exchange_rate": self.pick(VALUES + [2.0] * 25),
            }
            for code, year in self._some(product(CODES[1:], YEARS), 0.9)
        ]

    def currency_history(self) -> list[dict]:
        return [
            history(
                code,
                self.pick(
                    [None, {}, *[dict.fromkeys(self._some(YEARS, 0.3), 8.0)] * 3]
                ),
                adoption_year=self.pick([None, 2012, 2016]),
                conversion=self.pick([None, 0.5, 4.0]),
            )
            for code in CODES[:-1]
        ]

    def country_codes(self) -> list[dict]:
        schemes = {
            "m49": ["1", "001", "02", "20", "00"],
            "iso2": ["NA", "AB", "ab"],
            "iso3": CODES,
        }
        return [
            code_mapping_row(
                scheme, code, self.pick([*CODES[:3], "XM"]), self.pick(NAMES)
            )
            for scheme, codes in schemes.items()
            for code in codes
        ]

    def revisions(self) -> list[dict]:
        rows = self._rows(
            900,
            country_code=[*EDGE_CASE_CODES, "NEW", None],
            country_name=NAMES,
            year=[2015, 2016, 2016, 2025, None],
            value=[*VALUES, None],
            indicator_type=[*INDICATORS[:3], "", None],
            source=["a", "a", "b", "", None],
            ingested_at=[day(-1), day(0), day(0.5), day(1)],
        )
        return self.chance.choices(self._numbered("revision_id", rows), k=1200)

    def view_requests(self) -> list[dict]:
        sizes = [*range(18), *[2] * 30]
        code_lists = [self.chance.choices([*EDGE_CASE_CODES, None], k=n) for n in sizes]
        rows = self._rows(
            600,
            kind=["country", "compare", "fetch", "search", "other"],
            codes=[*code_lists, None],
            indicator_type=[*INDICATORS, None],
            year_from=[None, 2012, 2016],
            year_to=[None, 2015, 2016],
            usd=[None, False, True, True],
            area_query=[
                *M49_CODES,
                *NAMES,
                "AN",
                "'d '",
                "ÎLE",
                "%",
                "a.b",
                "l.n",
                "n",
            ],
            requested_at=[day(-2), day(0), day(0.5), day(9)],
        )
        return self._numbered("request_id", rows)

    def food_prices(self) -> list[dict]:
        return self._rows(
            1500,
            area_code=["1", " 20 ", "7", "", None],
            area_code_m49=M49_CODES,
            area=NAMES,
            item_code=["23013"] * 5 + ["\t23013 ", "230130", None],
            item=NAMES,
            month=self._texts(range(14)),
            year=self._texts([2015, 2016]),
            value=self._texts(VALUES[:-1]),
        )

    def wage_sectors(self) -> list[dict]:
        return self._rows(
            4000,
            ref_area=[*EDGE_CASE_CODES, None],
            source=["S1", "S2", "S2 ", "", None],
            sex=SEXES,
            classif1=["ECO_SECTOR_TOTAL"] * 3 + ["FARM", "MINE", "", None],
            classif2=CURRENCIES,
            time=self._texts(YEARS[4:7]),
            obs_value=self._texts(VALUES[:-1]),
        )

    def house_prices(self) -> list[dict]:
        periods = [
            "2016-Q1",
            " 2016-Q2",
            "2016-Q3",
            "2016-Q4",
            "2017-Q1",
            "2017-Q5",
            "Q3-20275",
        ]
        return self._rows(
            300,
            ref_area=["NA", " AB", "ab", "na", "ZZ", "", None],
            time_period=self._texts([*periods, "2028-Q1", "0001-Q1"]),
            obs_value=self._texts(VALUES[:-1]),
        )

    def wage_files(self) -> list[dict]:
        bodies = [None, "", "busy\n"]
        for _ in range(6):
            rows = self._rows(
                25,
                ref_area=[*EDGE_CASE_CODES, "FEW"],
                sex=["SEX_T"] * 4 + SEXES,
                classif1=CURRENCIES,
                time=self._texts(YEARS),
                obs_value=self._texts(VALUES[:-1]),
                note=NAMES,
            )
            buffer = io.StringIO()
            writer = csv.DictWriter(
                buffer, self.chance.sample(list(rows[0]), len(rows[0]))
            )
            writer.writeheader()
            writer.writerows(rows)
            bodies.append(buffer.getvalue())
        return wage_files(*bodies)

    def api_responses(self) -> list[dict]:
        rows = self._rows(
            80, pull_id=range(9), feed=["cpi", "fx"], fetched_at=[day(0), day(1)]
        )
        for row in rows:
            records = self._rows(
                self.pick([0, 9, 9]),
                code=[*EDGE_CASE_CODES, None],
                year=[2015, 2016, 2016, 1960, 1980, 2026, 2027, "2016Q1"],
                value=[*VALUES, 7, None, "5", True, [1]],
                name=NAMES,
            )
            pagination = {"page": self.pick([1, 2, "1"]), "pages": self.pick([1, 1, 2])}
            body = page(*(record(**fields) for fields in records), **pagination)
            nested_body = json.dumps(
                [{"about": {}} | json.loads(body)[0], json.loads(body)[1]]
            )
            row["body"] = self.pick([body, body, body, nested_body, body[:-1], None])
        return self._numbered("response_id", rows)

    def feed_requests(self) -> list[dict]:
        code_lists = [
            self.chance.choices([*EDGE_CASE_CODES, "XM", None], k=n) for n in range(12)
        ]
        rows = self._rows(
            200,
            codes=[*code_lists, None],
            indicator_type=[*INDICATORS, "fx", "annual_wage", None],
            year_from=[None, 1960, 2016],
            year_to=[None, 2015, 2016],
            requested_at=[day(0)],
        )
        return self._numbered("request_id", rows)
