"""GPS track analysis: map matching, detour detection and route shape inference."""
