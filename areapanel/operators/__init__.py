"""Generic DataFrame -> DataFrame operators for entity x period panels."""
