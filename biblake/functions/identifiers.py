"""Extract publication identifiers and resolve them to URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    try_element_at,
    when,
)

from biblake.functions.text import first_match, lower_ascii

# URL template for each identifier type, in priority order for filling in a missing URL.
LINK_FORMATS = {
    "pmcid": "https://www.ncbi.nlm.nih.gov/pmc/articles/%s/",
    "doi": "https://doi.org/%s",
    "pmid": "https://www.ncbi.nlm.nih.gov/pubmed/%s",
}


def extract_labelled_identifier(extra: Column | str, label: str) -> Column:
    """Extract the value from the last ``PMID: 90123``-style line of ``extra``, ignoring case."""
    pattern = rf"(?idm)^{label}:[\p{{IsWhite_Space}}&&[^\n]]+(\P{{IsWhite_Space}}+)"
    return try_element_at(regexp_extract_all(extra, lit(pattern)), lit(-1))


def identifiers(doi: Column, extra: Column | str) -> dict[str, Column]:
    """Return an item's identifiers keyed by type. Missing identifiers are null."""
    return {
        "pmid": extract_labelled_identifier(extra, "PMID"),
        "pmcid": extract_labelled_identifier(extra, "PMCID"),
        "doi": doi,
    }


def resolve_url(url: Column, ids: dict[str, Column]) -> Column:
    """Return the item's URL, falling back to one built from its highest-priority identifier."""
    return coalesce(
        url,
        *(
            _build_identifier_url(ids[id_type], template)
            for id_type, template in LINK_FORMATS.items()
        ),
    )


def url_source(url: Column, ids: dict[str, Column]) -> Column:
    """Return the source that ``resolve_url`` uses: ``url``, an identifier type, or null."""
    sources = {"url": url, **{id_type: ids[id_type] for id_type in LINK_FORMATS}}
    return coalesce(
        *(when(value.isNotNull(), source) for source, value in sources.items())
    )


def clean_doi(doi: Column | str) -> Column:
    """Extract a lowercase DOI without resolver prefix or trailing text; null if there is none."""
    return lower_ascii(first_match(doi, r"10\.\S*"))


def _build_identifier_url(identifier: Column, template: str) -> Column:
    prefix, suffix = template.split("%s")
    url = concat(lit(prefix), identifier, lit(suffix))
    return when(identifier.startswith("http"), identifier).otherwise(url)
