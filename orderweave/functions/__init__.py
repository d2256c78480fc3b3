"""Column expressions shared by the jobs; all run inside the JVM."""

from orderweave.functions.charset import decodes_strictly, encodable, strict_decode
from orderweave.functions.serial import decode_serial, encode_serial, is_serial
from orderweave.functions.text import blank, trim_controls, utf8_length

__all__ = [
    "blank",
    "decode_serial",
    "decodes_strictly",
    "encodable",
    "encode_serial",
    "is_serial",
    "strict_decode",
    "trim_controls",
    "utf8_length",
]
