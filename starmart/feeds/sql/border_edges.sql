SELECT state_code, ring_no,
       vertices[i].latitude AS y1, vertices[i].longitude AS x1,
       vertices[i % len(vertices) + 1].latitude AS y2,
       vertices[i % len(vertices) + 1].longitude AS x2
FROM (SELECT *, generate_subscripts(vertices, 1) AS i FROM state_borders)
