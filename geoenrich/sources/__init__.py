"""Readers and writers for the hotel, weather and gazetteer tables."""
