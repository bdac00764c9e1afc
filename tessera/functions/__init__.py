"""Geometry arithmetic used inside Spark tasks: WKB and text codecs, cell cutting, polygon overlay,
projection and measures. Pure NumPy; nothing here starts or touches a Spark session."""
