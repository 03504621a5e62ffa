"""An inverted index stored as a regular keyed table and queried with joins."""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.text import word_terms
from keyloom.operators.joins import with_size_estimate
from keyloom.runtime import (
    repartition_small_input,
    estimate_file_bytes,
    get_sort_task_count,
)
from keyloom.sources.spec import TableSpec


@dataclass(frozen=True)
class Search:
    """A query whose conditions must all match. Results are neither scored nor limited.

    Attributes:
        words: Query text per text field. All of its terms must occur, in any order.
        exact: Required value per exact-match field.
        ranges: Inclusive (min, max) bounds per integer exact-match field.
    """

    words: Mapping[str, str] = field(default_factory=dict)
    exact: Mapping[str, str | int] = field(default_factory=dict)
    ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    def index_conditions(self) -> list[tuple[str, Column]]:
        """Return (field, term predicate) pairs. A hit needs a matching index entry for each pair.

        A common value, such as a status, has an entry for most rows. If the query has text terms,
        only those are looked up in the index, and value filters are applied to the resulting rows.
        """
        term = F.col("term")
        text_conditions = [
            (name, term == word)
            for name, text in self.words.items()
            for word in _terms(text)
        ]
        value_conditions = [
            *((name, term == str(value)) for name, value in self.exact.items()),
            *(
                (name, term.try_cast("bigint").between(*bounds))
                for name, bounds in self.ranges.items()
            ),
        ]
        if not text_conditions and not value_conditions:
            raise ValueError("a search needs at least one term, value or range")
        return text_conditions or value_conditions

    def row_condition(self) -> Column:
        """Return a predicate that applies the exact-match and range filters to the source table."""
        conditions = [
            *(F.col(name) == value for name, value in self.exact.items()),
            *(F.col(name).between(*bounds) for name, bounds in self.ranges.items()),
        ]
        return reduce(operator.and_, conditions, F.lit(True))


@dataclass(frozen=True)
class SearchSchema:
    """The searchable columns of a table with a single-column key, and how they are indexed.

    Attributes:
        table: The source table. Its key is also the default search field.
        text: String or array columns that are tokenized into case-sensitive terms.
        exact: Columns whose entire value is indexed as a single term.
    """

    table: TableSpec
    text: tuple[str, ...]
    exact: tuple[str, ...]

    @property
    def key(self) -> str:
        """The key column of the source table."""
        (key,) = self.table.key
        return key

    @property
    def index(self) -> TableSpec:
        """The index table, sorted by term so that searches can skip pages without their terms."""
        columns = {
            "field": "string",
            "term": "string",
            self.key: self.table.columns[self.key],
        }
        key = ("term", "field", self.key)
        return TableSpec(f"{self.table.name}_index", columns, key, unsorted=(self.key,))

    @property
    def index_changes(self) -> TableSpec:
        """The changelog of entries added (+1) or removed (-1) since an index build (``edition``)."""
        index = self.index
        columns = {**index.columns, "edition": "bigint", "sign": "int"}
        return replace(
            index,
            name=f"{index.name}_changes",
            columns=columns,
            key=(*index.key, "edition"),
        )

    def default_search(self, text: str) -> Search:
        """Build a search for all terms of ``text`` in the default field."""
        return Search(words={self.key: text})

    def entries(self, df: DataFrame) -> DataFrame:
        """Build the distinct (``field``, ``term``, key) entries for ``df`` without a shuffle."""
        field_structs = (
            F.struct(F.lit(name).alias("field"), self._terms_of(name).alias("terms"))
            for name in (*self.text, *self.exact)
        )
        terms_by_field = repartition_small_input(df).select(
            self.key, F.inline(F.array(*field_structs))
        )
        return terms_by_field.select(
            "field", F.explode("terms").alias("term"), self.key
        )

    def segments(self, df: DataFrame) -> DataFrame:
        """Build index entries in partitions of bounded size, keeping each row's entries together.

        A row produces many entries that all repeat its key, so repartition before exploding.
        """
        return self.entries(
            df.repartitionByRange(
                get_sort_task_count(estimate_file_bytes(df)), self.key
            )
        )

    def hits(self, index_df: DataFrame, searches: Mapping[str, Search]) -> DataFrame:
        """Return the ``search`` name and key of every hit, using a single filtered index scan."""
        all_conditions, match_exprs = [], {}
        for name, search in searches.items():
            self._check(search)
            conditions = [
                (F.col("field") == field_name) & condition
                for field_name, condition in search.index_conditions()
            ]
            all_conditions += conditions
            match_exprs[name] = reduce(operator.and_, map(F.bool_or, conditions))
        return (
            index_df.filter(reduce(operator.or_, all_conditions))
            .groupBy(self.key)
            .agg(
                F.array(
                    *(F.when(is_match, name) for name, is_match in match_exprs.items())
                ).alias("search")
            )
            .select(F.explode("search").alias("search"), self.key)
            .dropna(subset="search")
        )

    def find(
        self, df: DataFrame, index_df: DataFrame, searches: Mapping[str, Search]
    ) -> DataFrame:
        """Return the rows that match each search, with the ``search`` name as the first column."""
        hits = with_size_estimate(self.hits(index_df, searches))
        row_conditions = {
            name: search.row_condition() for name, search in searches.items()
        }
        per_search_conditions = (
            (F.col("search") == name) & condition
            for name, condition in row_conditions.items()
        )
        return (
            hits.join(
                df.filter(reduce(operator.or_, row_conditions.values())), self.key
            )
            .filter(reduce(operator.or_, per_search_conditions))
            .select("search", *df.columns)
        )

    def _terms_of(self, name: str) -> Column:
        if name in self.exact:
            return F.when(F.col(name).isNotNull(), F.array(F.col(name).cast("string")))
        return F.array_distinct(word_terms(F.concat_ws(" ", name)))

    def _check(self, search: Search) -> None:
        text_fields = set(search.words)
        exact_fields = {*search.exact, *search.ranges}
        if invalid_fields := text_fields.difference(
            self.text
        ) | exact_fields.difference(self.exact):
            raise ValueError(
                f"{self.table.name} has no index for that search on {sorted(invalid_fields)}"
            )


def _terms(text: str) -> list[str]:
    """Tokenize query text into distinct alphanumeric terms, matching the index tokenizer."""
    return list(dict.fromkeys(re.findall(r"[^\W_]+", text)))
