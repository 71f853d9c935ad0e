"""DuckDB reference SQL building blocks (tables registered as views by name).

These state independently, in plain SQL with whole-group windows, what the
Spark plans compute, and serve as test oracles on small tables.
"""

from __future__ import annotations

TILE_CELLS = 256


def valid_tiles(table: str, year: int) -> str:
    """Latest complete delivery per tile of one year (exact repeats collapse)."""
    return f"""SELECT tile_col, tile_row, cells FROM {table}
      WHERE year = {year} AND len(cells) = ncols * nrows
      QUALIFY row_number() OVER (PARTITION BY tile_col, tile_row
                                 ORDER BY loaded_at DESC, source_file DESC) = 1"""


def light_cells(year: int, name: str = "light") -> str:
    """Cells of the valid light tiles, NaN as NULL."""
    return f"""SELECT tile_col, tile_row, CAST(px AS INTEGER) AS px,
             CAST(CASE WHEN isnan(v) THEN NULL ELSE v END AS FLOAT) AS {name}
      FROM (SELECT tile_col, tile_row, unnest(range(len(cells))) AS px, unnest(cells) AS v
            FROM ({valid_tiles('light_tiles', year)}))"""


def pop_cells(year: int, name: str = "pop") -> str:
    """Cells of the valid population tiles, NaN and -999999 as NULL."""
    return f"""SELECT tile_col, tile_row, CAST(px AS INTEGER) AS px,
             CAST(CASE WHEN isnan(v) OR v = -999999 THEN NULL ELSE v END AS FLOAT) AS {name}
      FROM (SELECT tile_col, tile_row, unnest(range(len(cells))) AS px, unnest(cells) AS v
            FROM ({valid_tiles('pop_tiles', year)}))"""


def wealth_expr(light: str, pop: str, crush: float, top_code: float) -> str:
    d = f"(CASE WHEN {pop} < {crush} THEN 0.0 WHEN {pop} > {top_code} THEN {top_code} ELSE {pop} END)"
    return f"CAST((CAST({light} AS DOUBLE) + 1.0) / NULLIF({d}, 0.0) AS FLOAT)"


def wealth_layer(year: int, crush: float = 3, top_code: float = 252, pop_year: int | None = None) -> str:
    """tile_col, tile_row, px, light, wealth, pop for one year."""
    pop_year = year if pop_year is None else pop_year
    return f"""SELECT l.tile_col, l.tile_row, l.px, l.light, p.pop,
             {wealth_expr('l.light', 'p.pop', crush, top_code)} AS wealth
      FROM ({light_cells(year)}) l JOIN ({pop_cells(pop_year)}) p USING (tile_col, tile_row, px)"""


ZONES = "SELECT DISTINCT tile_col, tile_row, px, code FROM zone_cells"
ZONE_CODES = "SELECT DISTINCT code FROM zone_cells WHERE code IS NOT NULL AND code <> 0"


def gini_select(group: str, value: str = "wealth", weight: str = "pop", src: str = "u") -> str:
    """Gini per group over usable rows of ``src`` (whole-group windows)."""
    return f"""SELECT {group}, CASE WHEN count(*) = 0 OR sum(m * w) = 0 THEN 0.0
                  ELSE sum(m * w * (2 * c - m)) / (sum(m * w) * sum(m)) - 1 END AS gini,
             count(*) AS n_cells, sum(m) AS population
      FROM (SELECT {group}, CAST({value} AS DOUBLE) AS w, CAST({weight} AS DOUBLE) AS m,
                   sum(CAST({weight} AS DOUBLE)) OVER (PARTITION BY {group} ORDER BY CAST({value} AS DOUBLE)
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
            FROM {src})
      GROUP BY {group}"""


USABLE = "wealth IS NOT NULL AND pop IS NOT NULL AND pop >= 1"


def growth_select(group: str, src: str = "p") -> str:
    """Rank-covariance growth per group over complete pairs (a, b) of ``src``."""
    return f"""SELECT {group}, CASE WHEN count(*) = 0 THEN 0.0 WHEN count(*) = 1 THEN NULL
                  ELSE covar_samp(g, idx) END AS growth, count(*) AS n_pairs
      FROM (SELECT {group}, idx, b / sum(b * b / a) OVER (PARTITION BY {group})
                                 - a / sum(b) OVER (PARTITION BY {group}) AS g
            FROM (SELECT {group}, CAST(a AS DOUBLE) AS a, CAST(b AS DOUBLE) AS b,
                         row_number() OVER (PARTITION BY {group} ORDER BY b ASC, a DESC) - 1 AS idx
                  FROM {src} WHERE a IS NOT NULL AND b IS NOT NULL))
      GROUP BY {group}"""
