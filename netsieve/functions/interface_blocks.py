"""Extract interface blocks from configuration text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from netsieve.functions import config_text
from netsieve.functions.arrays import index_by, let

INTERFACE_HEAD = r"interface +[^ \n][^\n]*+"


def name_of(block: Column) -> Column:
    """Extract the interface name from a block, with spaces removed."""
    after_keyword = F.substr(block, F.lit(len("\ninterface ")))
    return config_text.without_spaces(F.substring_index(after_keyword, "\n", 1))


def _merge_blocks_by_name(blocks: Column) -> Column:
    def concat_blocks(name_index: Column) -> Column:
        def prepend_separator(entry: Column, pos: Column) -> Column:
            separator = F.when(F.get(name_index, pos - 1)["key"] != entry["key"], "\n")
            return F.concat_ws("", separator, F.get(blocks, entry["value"]))

        return F.array_join(F.transform(name_index, prepend_separator), "")

    return F.split(let(index_by(blocks, name_of), concat_blocks), r"\n(?=\n)")


def interface_blocks(text: Column) -> Column:
    """Return one block per interface, concatenating blocks with the same name in file order."""

    def merge_duplicates(blocks: Column) -> Column:
        names = F.array_distinct(F.transform(blocks, name_of))
        return F.when(F.size(names) == F.size(blocks), blocks).otherwise(
            _merge_blocks_by_name(blocks)
        )

    return let(config_text.extract_blocks(text, INTERFACE_HEAD), merge_duplicates)
