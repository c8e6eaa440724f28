"""Mix data sources by target weight into shards of fixed-length token blocks."""
