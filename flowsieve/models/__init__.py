"""Detector and attacker models: scoring, sample generation, training and persistence."""
