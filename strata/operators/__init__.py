"""Lazy DataFrame -> DataFrame operators of the warehouse loads."""
