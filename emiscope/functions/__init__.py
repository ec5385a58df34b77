"""Column -> Column helpers shared by the operators and plans."""

from emiscope.functions.categories import (INCOME_LEVELS, KNOWN_GASES, KNOWN_SECTORS,
                                           level_position, transport_type)
from emiscope.functions.numeric import (LOG_BIN_EDGES, bin_by_edges, in_billions, is_finite,
                                        ln_positive, positive, short_number)
from emiscope.functions.sums import partial_sum, present, safe_sum
from emiscope.functions.text import (clean_header_name, clean_header_names, sentence_case,
                                     strip_sector_suffixes, wrap_words)
from emiscope.functions.instants import utc_date, utc_year, utc_year_start

__all__ = [
    "INCOME_LEVELS", "KNOWN_GASES", "KNOWN_SECTORS", "LOG_BIN_EDGES",
    "bin_by_edges", "clean_header_name", "clean_header_names", "in_billions", "is_finite",
    "level_position", "ln_positive", "partial_sum", "positive", "present", "safe_sum",
    "sentence_case", "short_number", "strip_sector_suffixes", "transport_type",
    "utc_date", "utc_year", "utc_year_start", "wrap_words",
]
