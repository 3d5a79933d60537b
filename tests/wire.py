"""Unoptimized reference TFRecord encoder and decoder, independent of the library's implementation."""

import gzip
import struct
import zlib


def masked_crc(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    crc ^= 0xFFFFFFFF
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def frame_record(payload):
    length = struct.pack("<Q", len(payload))
    return length + masked_crc(length) + payload + masked_crc(payload)


def decode_shard(shard):
    """Return the record payloads of a gzip-compressed shard, or None if it is corrupt."""
    try:
        data = gzip.decompress(shard)
    except (OSError, EOFError, zlib.error):
        return None
    payloads = []
    while data:
        payloads.append(data[12 : 12 + int.from_bytes(data[:8], "little")])
        if not data.startswith(frame_record(payloads[-1])):
            return None
        data = data[16 + len(payloads[-1]) :]
    return payloads if shard else None


def _decode_varint(data, offset):
    value = shift = 0
    while data[offset] > 127:
        value = value | (data[offset] & 127) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1


def _fields(data):
    offset, fields = 0, []
    while offset < len(data):
        tag, offset = _decode_varint(data, offset)
        length, offset = _decode_varint(data, offset)
        if tag & 7 != 2 or offset + length > len(data):
            raise ValueError("not a message")
        fields.append((tag >> 3, data[offset : offset + length]))
        offset += length
    return fields


def _decode_feature_values(feature):
    values = []
    for kind, value_list in _fields(feature):
        for _, data in _fields(value_list):
            if kind == 1:
                values.append(data.decode())
            elif kind == 2:
                values += struct.unpack(f"<{len(data) // 4}f", data)
            while kind == 3 and data:
                unsigned, size = _decode_varint(data, 0)
                values.append(unsigned - (unsigned >> 63 << 64))
                data = data[size:]
    return values


def decode_sequence_example(payload):
    """Return a SequenceExample's context and feature lists as dictionaries, or None if it is malformed."""
    sections = {1: {}, 2: {}}
    try:
        for section, entries in _fields(payload):
            for _, entry in _fields(entries):
                entry_fields = dict(_fields(entry))
                value = entry_fields.get(2, b"")
                sections[section][entry_fields[1].decode()] = (
                    _decode_feature_values(value)
                    if section == 1
                    else [
                        _decode_feature_values(feature) for _, feature in _fields(value)
                    ]
                )
    except (ValueError, LookupError):
        return None
    return sections[1], sections[2]


def field(field_number, data):
    length_varint = (
        [len(data)] if len(data) < 128 else [len(data) & 127 | 128, len(data) >> 7]
    )
    return bytes([field_number << 3 | 2, *length_varint]) + data


def encode_map_entry(name, value):
    return field(1, field(1, name.encode()) + field(2, value))


def texts(*values):
    return field(1, b"".join(field(1, value) for value in values))


def encode_float_feature(*values):
    return field(2, field(1, struct.pack(f"<{len(values)}f", *values)))
