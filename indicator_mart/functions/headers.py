"""Column expressions for the header and cell arrays of a wide-format sheet."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from indicator_mart.functions.text import strip_space
from indicator_mart.model import SheetLayout


def clean_headers(headers: Column) -> Column:
    """Name blank headers ``Unnamed: <position>``, suffix the k-th duplicate with ``.k``, then strip whitespace.

    The suffix prevents a duplicate month column from being parsed as the same month again.
    """

    def fill_blank_header(header: Column, position: Column) -> Column:
        return F.when(header != "", header).otherwise(
            F.concat(F.lit("Unnamed: "), position.cast("string"))
        )

    def suffix_duplicates(names: Column) -> Column:
        def add_suffix(name: Column, position: Column) -> Column:
            prior_count = position - F.size(
                F.array_remove(F.slice(names, 1, position), name)
            )
            return F.concat_ws(
                ".", name, F.when(prior_count > 0, prior_count.cast("string"))
            )

        return F.when(
            F.size(F.array_distinct(names)) == F.size(names), names
        ).otherwise(F.transform(names, add_suffix))

    # Wrap the filled headers in a one-element array so they are evaluated once instead of once per reference.
    unique_headers = F.transform(
        F.array(F.transform(headers, fill_blank_header)), suffix_duplicates
    )[0]
    return F.transform(unique_headers, strip_space)


def has_id_headers(headers: Column, layout: SheetLayout) -> Column:
    """Check whether the cleaned headers include both the group and indicator columns."""
    return (F.array_position(headers, layout.group_header) > 0) & (
        F.array_position(headers, layout.indicator_header) > 0
    )


def is_present(cell: Column, layout: SheetLayout) -> Column:
    """Check that a cell is not null, empty or an exact match for a missing-value marker."""
    return cell.isNotNull() & ~cell.isin("", *layout.missing_markers)
