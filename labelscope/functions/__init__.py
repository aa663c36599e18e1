"""Column expressions shared by the operators; all run inside the JVM."""
from labelscope.functions.numeric import level_suffix, nan_to_null, number_text_pattern, strip_blanks

__all__ = [
    
    "level_suffix", "nan_to_null", "number_text_pattern", "strip_blanks",
]
