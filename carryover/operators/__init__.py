"""Generic DataFrame -> DataFrame building blocks: joins, code mapping, hierarchy walks and
snapshot selection.  They take column names and know nothing about recruiting."""
