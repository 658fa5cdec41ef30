-- uses: labelled_timetable
SELECT *, arrival_sec::DOUBLE AS arrival_td, departure_sec::DOUBLE AS departure_td
FROM labelled_timetable
