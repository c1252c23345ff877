WITH jobs AS (
    SELECT DISTINCT source_name AS board, trim(lower(title), ' ') AS role,
           trim(lower(company_name), ' ') AS employer
    FROM positions
    WHERE board <> '' AND role <> '' AND employer <> ''
), sizes AS (SELECT board, count(*) AS n FROM jobs GROUP BY ALL),
counted AS (
    SELECT a.board AS board_a, b.board AS board_b, a.n AS jobs_a, b.n AS jobs_b,
           (SELECT count(*) FROM jobs x JOIN jobs y USING (role, employer)
            WHERE x.board = a.board AND y.board = b.board) AS shared_jobs
    FROM sizes a JOIN sizes b ON a.board < b.board
)
SELECT *, shared_jobs / (jobs_a + jobs_b - shared_jobs) AS overlap FROM counted
